"""Totals, quota report and user store against a plain-Python brute force.

Random small inputs with NULL keys, NULL bytes, negative bytes, repeated
rows, unknown users and ids on conflicting rows.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bytemeter import schemas
from bytemeter.operators.enrich import join_users
from bytemeter.operators.metrics import byte_totals, quota_violations
from bytemeter.operators.users import user_store

IDS = ["u1", "u2", "u3", "U1", "ghost", None]
user_rows = st.lists(
    st.tuples(
        st.sampled_from(IDS),
        st.sampled_from(["Ann", None]),
        st.sampled_from(["a@x", "b@x", None]),
        st.sampled_from([10, 50, None]),
    ),
    max_size=8,
)
message_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-400, 8000)),
        st.sampled_from(["chat", "Chat", None]),
        st.sampled_from(IDS),
        st.sampled_from(["A", "B", None]),
        st.one_of(st.none(), st.integers(-20, 60)),
    ),
    max_size=25,
)


def brute_users(rows):
    by_id = defaultdict(set)
    for r in rows:
        if r[0] is not None:
            by_id[r[0]].add(r)
    return {i: next(iter(v)) for i, v in by_id.items() if len(v) == 1}


def brute_sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def brute_totals(messages, users, width):
    groups = defaultdict(list)
    for t, app, uid, ant, b in messages:
        if t is None or uid not in users:
            continue
        start = t - t % width
        for tag, key in [(schemas.ANTENNA_TOTAL, ant), (schemas.APP_TOTAL, app), (schemas.USER_TOTAL, uid)]:
            groups[(tag, start, key)].append(b)
    return {k: brute_sum(v) for k, v in groups.items()}


def brute_quota(messages, users, width):
    groups = defaultdict(list)
    for t, _, uid, _, b in messages:
        if t is None or uid not in users:
            continue
        _, _, email, quota = users[uid]
        groups[(email, quota, t - t % width)].append(b)
    out = {}
    for (email, quota, start), values in groups.items():
        usage = brute_sum(values)
        if usage is not None and quota is not None and usage > quota:
            out[(email, quota, start)] = usage
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(users=user_rows, messages=message_rows, width=st.sampled_from([300, 3600]))
def test_matches_brute_force(spark, users, messages, width):
    subscribers = spark.createDataFrame(users, schemas.USERS)
    store = user_store(subscribers)
    expected_users = brute_users(users)
    assert {r.id: tuple(r) for r in store.collect()} == expected_users

    msgs = spark.createDataFrame(messages, schemas.MESSAGE)
    enriched = join_users(msgs, store, keep=schemas.MESSAGE_FIELDS).cache()
    got = {
        (r.type, int(r.timestamp.timestamp()), r.id): r.value
        for r in byte_totals(enriched, width).collect()
    }
    assert got == brute_totals(messages, expected_users, width)
    got_quota = {
        (r.email, r.quota, int(r.timestamp.timestamp())): r.usage for r in quota_violations(enriched, width).collect()
    }
    assert got_quota == brute_quota(messages, expected_users, width)
    enriched.unpersist()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(messages=message_rows)
def test_three_metric_types_total_the_same_per_window(spark, messages):
    """With no NULL bytes, antenna, app and user totals agree in every window."""
    rows = [m for m in messages if m[4] is not None]
    users = spark.createDataFrame([(i, "n", "e", 1) for i in IDS if i is not None], schemas.USERS)
    enriched = join_users(spark.createDataFrame(rows, schemas.MESSAGE), users, keep=schemas.MESSAGE_FIELDS)
    per_type = defaultdict(dict)
    for r in byte_totals(enriched, 300).groupBy("type", "timestamp").sum("value").collect():
        per_type[r["type"]][r["timestamp"]] = r["sum(value)"]
    assert len({tuple(sorted(v.items())) for v in per_type.values()}) <= 1
