"""Loading users and their hourly quotas into the user store.

The store holds one row per user id, the state both jobs join against.
A load takes provisioning rows, keeps ids whose rows agree (see
:mod:`bytemeter.operators.users`) and writes the refused rows to a reject
output. Loading is repeatable: a user already in the store is replaced by
the newly loaded row for that id, and loading the same rows twice leaves
the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bytemeter import schemas
from bytemeter.operators.history import effective_changes, user_periods
from bytemeter.operators.users import load_rejects, user_store


def load_users(subscribers: DataFrame, store, rejects) -> DataFrame:
    """Merge provisioning rows into the user store; returns the new store.

    ``store`` and ``rejects`` are tables from :mod:`bytemeter.sources.stores`. A
    ``VersionedTable`` as ``store`` keeps running jobs on the users they started with.
    Ids in this load replace their stored rows; other stored ids are kept.
    The merged store is checkpointed before it overwrites the old one, so
    the write never reads the table it replaces.
    """
    incoming = user_store(subscribers)
    kept = store.read().join(incoming.select("id"), "id", "left_anti")
    merged = kept.select(*schemas.USER_COLUMNS).unionByName(incoming.select(*schemas.USER_COLUMNS))
    merged = merged.checkpoint(eager=True)
    store.overwrite(merged)
    rejects.overwrite(load_rejects(subscribers))
    return merged


def load_history(changes: DataFrame, log, history, rejects) -> DataFrame:
    """Merge entries of the provisioning log into the users' history; returns the history.

    ``log`` and ``history`` are versioned tables. Entries are merged with all those
    loaded before, so one that comes late is filed into the periods it belongs to,
    and loading entries again changes nothing. Entries without an id go to ``rejects``.
    """
    log.overwrite(effective_changes(log.read().unionByName(changes.select(*log.schema.fieldNames()))))
    history.overwrite(user_periods(log.read()))
    rejects.overwrite(changes.where("id is null"))
    return history.read()
