"""Enrichment: join messages to the user store on the user id.

The join is inner and comes before every total, so traffic from unknown or
NULL ids is missing from the antenna and app totals as well as the user
totals. Ids compare exactly: case and white space matter.

Spark chooses how to join from the sizes it measures: a small user store is
sent to every task, and a large one is shuffled, where adaptive execution
splits the partition of an id that sends much of the traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter import schemas

# Parts that a busy id's messages are dealt to where adaptive execution can't split them.
SPREAD = 16

# An id is busy if it sends more than this share of all messages.
BUSY_SHARE = 0.01


def busy_ids(messages: DataFrame, share: float = BUSY_SHARE) -> list[str]:
    """The ids that send more than ``share`` of ``messages``; there are fewer than 1 / ``share`` of them.

    A sketch finds them in one pass, with memory that doesn't grow with the number of ids.
    """
    most = int(1 / share)
    found = messages.agg(F.count(F.lit(1)).alias("all"), F.expr(f"approx_top_k(id, {most}, {100 * most})").alias("top")).first()
    return [item["item"] for item in found["top"] or [] if item["item"] is not None and item["count"] > share * found["all"]]


def join_users(messages: DataFrame, users: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """Messages of known users, with the user's name, email and quota added.

    ``keep`` lists the message columns to keep, in order, ahead of name, email
    and quota (default: all message columns).
    """
    cols = keep if keep is not None else messages.columns
    return messages.join(users.select(*schemas.USER_COLUMNS), "id").select(*cols, *schemas.USER_DETAILS)


def known_user_stream(
    messages: DataFrame, users: DataFrame, details: Sequence[str] = (), busy: Sequence[str] = ()
) -> DataFrame:
    """The messages of known users in a stream, with the users' ``details``.

    A micro-batch runs without adaptive execution, so all messages of an id would meet
    its user in one task. The ``busy`` ids (see :func:`busy_ids`) are therefore repeated
    once for every part, and each of their messages joins the part that its other fields
    name. Other users appear once.

    Messages and users are shuffled to each other. Sending the users to every task would
    take all of them through the driver again in each micro-batch.
    """
    if not busy:
        return messages.join(users.select("id", *details).hint("merge"), "id").select(*messages.columns, *details)
    is_busy = F.col("id").isin(list(busy))
    parts = F.when(is_busy, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    part = F.pmod(F.xxhash64("timestamp", "app", "antenna_id", "bytes"), F.lit(SPREAD)).cast("int")
    spread = users.select("id", *details, F.explode(parts).alias("part"))
    placed = messages.withColumn("part", F.when(is_busy, part).otherwise(0))
    return placed.join(spread.hint("merge"), ["id", "part"]).select(*messages.columns, *details)


def unknown_user_rows(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages whose id is NULL or matches no user: the traffic totals leave out."""
    return messages.join(users.select("id"), "id", "left_anti").select(*messages.columns)
