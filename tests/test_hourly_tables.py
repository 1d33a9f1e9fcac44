"""Replacing published hours, versions of the user store, and users' history."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from bytemeter import schemas
from bytemeter.plans.provisioning import load_history, load_users
from bytemeter.sources.stores import  ParquetTable, VersionedTable
from tests.rows import T, users

USERS = [("u1", "Ann", "a@example.com", 10), ("u2", "Bo", "b@example.com", 10)]
ON_TIME = [(0, "chat", "u1", "A", 11), (9, "chat", "ghost", "A", 1), (3600, "chat", "u2", "A", 11)]
# A refund takes u1 back under the quota; an unknown user's row is late in the second hour.
LATE = [(5, "mail", "u1", "B", -6), (3605, "mail", "ghost", "B", 2)]


def _sums(table):
    hours = {}
    for row in table.read().collect():
        hours.setdefault(row.timestamp, {}).setdefault(row.type, 0)
        hours[row.timestamp][row.type] += row.value
    return [set(found.values()) for _, found in sorted(hours.items())]


def test_users_loaded_anew_stay_readable_for_running_jobs(spark, scratch):
    store = VersionedTable(spark, os.path.join(scratch, "users"), schemas.USERS)
    rejects = ParquetTable(spark, os.path.join(scratch, "rejects"), schemas.USERS)
    assert store.read().count() == 0
    load_users(users(spark, USERS), store, rejects)
    in_use = store.read()
    load_users(users(spark, [("u3", "Cy", "c@example.com", 1)]), store, rejects)
    spark.catalog.clearCache()
    assert in_use.count() == 2
    assert store.read().count() == 3


def test_late_log_entries_are_filed_into_periods(spark, scratch):
    def at(seconds):
        return datetime.fromtimestamp(T + seconds, tz=timezone.utc)

    log = VersionedTable(spark, os.path.join(scratch, "log"), schemas.USER_CHANGES)
    history = VersionedTable(spark, os.path.join(scratch, "history"), schemas.USER_PERIODS)
    rejects = ParquetTable(spark, os.path.join(scratch, "rejects"), schemas.USER_CHANGES)
    entries = [(1, at(0), "u1", "Ann", None, 1), (2, at(20), "u1", "Ann", None, 1), (3, at(5), None, "No one", None, 1)]
    first = load_history(spark.createDataFrame(entries, schemas.USER_CHANGES), log, history, rejects)
    assert [(r.quota, r.valid_to) for r in first.collect()] == [(1, None)]
    assert rejects.read().count() == 1
    late = spark.createDataFrame([(4, at(10), "u1", "Ann", None, 2), (0, at(10), "u1", "Ann", None, 3)], schemas.USER_CHANGES)
    for _ in range(2):
        found = load_history(late, log, history, rejects).orderBy("valid_from").collect()
        assert [r.quota for r in found] == [1, 2, 1]
        assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]
