"""Hourly totals and quota report on a hand-built hour with every edge case."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from bytemeter import schemas
from bytemeter.operators.enrich import join_users, unknown_user_rows
from bytemeter.operators.metrics import byte_totals, quota_violations
from tests.rows import T, messages, users

USERS = [
    ("u1", "Ann", "a@example.com", 100),
    ("u2", "Bo", "b@example.com", 50),
    ("u3", "Cy", "shared@example.com", 60),
    ("u4", "Di", "shared@example.com", 60),
    ("u5", "Ed", "e@example.com", None),
    ("u6", "Fi", "f@example.com", 10),
]

MESSAGES = [
    (0, "chat", "u1", "A", 60),  # window start is included
    (3599, "video", "u1", "B", 40),  # usage equal to quota passes
    (10, "chat", "u2", "A", 51),  # one byte over quota
    (20, "chat", "u3", "B", 30),  # shared email and quota pool
    (30, "video", "u4", "B", 31),
    (40, None, "u5", "A", 999),  # NULL app is a group; NULL quota never fires
    (50, "mail", "u2", "C", None),  # a group of NULL bytes sums to NULL
    (60, "chat", "ghost", "A", 7),  # unknown user: in no total
    (3600, "chat", "u1", "A", 101),  # window end is excluded
    (None, "chat", "u1", "A", 5),  # no event time: in no window
]

H20 = datetime.fromtimestamp(T, tz=timezone.utc).replace(tzinfo=None)
H21 = datetime.fromtimestamp(T + 3600, tz=timezone.utc).replace(tzinfo=None)


@pytest.fixture()
def enriched(spark):
    return join_users(messages(spark, MESSAGES), users(spark, USERS), keep=schemas.MESSAGE_FIELDS)


def _totals(df):
    return {(r.type, r.timestamp.replace(tzinfo=None), r.id): r.value for r in df.collect()}


def test_join_keeps_known_users_only(spark):
    joined = join_users(messages(spark, MESSAGES), users(spark, USERS))
    assert joined.count() == 9
    unknown = unknown_user_rows(messages(spark, MESSAGES), users(spark, USERS))
    assert [r.id for r in unknown.collect()] == ["ghost"]


def test_hourly_totals(spark, enriched):
    got = _totals(byte_totals(enriched))
    a, p, u = schemas.ANTENNA_TOTAL, schemas.APP_TOTAL, schemas.USER_TOTAL
    assert got == {
        (a, H20, "A"): 1110, (a, H20, "B"): 101, (a, H20, "C"): None, (a, H21, "A"): 101,
        (p, H20, "chat"): 141, (p, H20, "video"): 71, (p, H20, "mail"): None, (p, H20, None): 999,
        (p, H21, "chat"): 101,
        (u, H20, "u1"): 100, (u, H20, "u2"): 51, (u, H20, "u3"): 30, (u, H20, "u4"): 31,
        (u, H20, "u5"): 999, (u, H21, "u1"): 101,
    }


def test_single_type_matches_all_types(spark, enriched):
    every = {k: v for k, v in _totals(byte_totals(enriched)).items() if k[0] == schemas.APP_TOTAL}
    only = _totals(byte_totals(enriched, types=[schemas.APP_TOTAL]))
    assert only == every


def test_twelve_five_minute_windows_add_up_to_their_hour(spark, enriched):
    five = byte_totals(enriched, 300).where("value IS NOT NULL").collect()
    by_hour = {}
    for r in five:
        hour = r.timestamp.replace(minute=0, second=0, tzinfo=None)
        by_hour[(r.type, hour, r.id)] = by_hour.get((r.type, hour, r.id), 0) + r.value
    hourly = {k: v for k, v in _totals(byte_totals(enriched)).items() if v is not None}
    assert by_hour == hourly


def test_quota_report(spark, enriched):
    got = {(r.email, r.usage, r.quota, r.timestamp.replace(tzinfo=None)) for r in quota_violations(enriched).collect()}
    assert got == {
        ("b@example.com", 51, 50, H20),
        ("shared@example.com", 61, 60, H20),
        ("a@example.com", 101, 100, H21),
    }
