"""The user store: one row per provisioned user id, with name, email and quota.

Provisioning rows are dirty: the same user may be loaded twice, or re-loaded
with different details. A repeated identical row is one user. An id whose
rows disagree is ambiguous; joining on it would double or misattribute
traffic, so it is refused along with rows that have no id at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter import schemas


def _details() -> F.Column:
    return F.struct(*[F.col(c) for c in schemas.USER_DETAILS])


def _id_consistency(subscribers: DataFrame) -> DataFrame:
    """Per non-NULL id: the smallest and largest detail tuple it was given.

    One shuffle on id with map-side partial aggregation. The two tuples are
    equal (NULL matching NULL) exactly when every row of the id is identical.
    """
    return (
        subscribers.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(_details()).alias("lo"), F.max(_details()).alias("hi"))
        .withColumn("consistent", F.col("lo").eqNullSafe(F.col("hi")))
    )


def user_store(subscribers: DataFrame) -> DataFrame:
    """The users both jobs join against: ids whose provisioning rows all agree.

    Details are kept exactly as given: no trimming, case folding or Unicode
    normalisation, so an email differing only in case is another email.
    """
    return (
        _id_consistency(subscribers)
        .where(F.col("consistent"))
        .select("id", "lo.name", "lo.email", "lo.quota")
    )


def load_rejects(subscribers: DataFrame) -> DataFrame:
    """Provisioning rows the load refuses, repeats included.

    Rows with a NULL id, and every row of an id whose rows differ in name,
    email or quota. Each input row is either in the store or here.
    """
    ambiguous = _id_consistency(subscribers).where(~F.col("consistent")).select("id")
    conflicting = subscribers.join(ambiguous, "id", "left_semi")
    missing_id = subscribers.where(F.col("id").isNull())
    return missing_id.select(*schemas.USER_COLUMNS).unionByName(conflicting.select(*schemas.USER_COLUMNS))
