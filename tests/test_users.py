"""The user store and the provisioning rows it refuses."""

from __future__ import annotations

from collections import Counter

from bytemeter import schemas
from bytemeter.operators.users import load_rejects, user_store

# Made-up provisioning rows: repeats, a re-provisioned id, NULLs and case variants.
ROWS = [
    ("u1", "Ann", "a@example.com", 100),
    ("u1", "Ann", "a@example.com", 100),
    ("u2", "Bo", "b@example.com", 50),
    ("u2", "Bo", "b@example.com", 500),
    ("u3", None, None, None),
    ("u3", None, None, None),
    ("U3", "Cy", "C@Example.com ", 60),
    ("u4", "Di", None, 70),
    ("u4", "Di", "d@example.com", 70),
    (None, "Nobody", "n@example.com", 1),
    (None, "Nobody", "n@example.com", 1),
]


def test_store_keeps_ids_whose_rows_agree(spark):
    store = user_store(spark.createDataFrame(ROWS, schemas.USERS))
    got = sorted(tuple(r) for r in store.collect())
    assert got == [("U3", "Cy", "C@Example.com ", 60), ("u1", "Ann", "a@example.com", 100), ("u3", None, None, None)]


def test_every_row_is_loaded_or_refused(spark):
    df = spark.createDataFrame(ROWS, schemas.USERS)
    stored = {r.id for r in user_store(df).collect()}
    refused = Counter(tuple(r) for r in load_rejects(df).collect())
    assert refused == Counter(
        [
            ("u2", "Bo", "b@example.com", 50),
            ("u2", "Bo", "b@example.com", 500),
            ("u4", "Di", None, 70),
            ("u4", "Di", "d@example.com", 70),
            (None, "Nobody", "n@example.com", 1),
            (None, "Nobody", "n@example.com", 1),
        ]
    )
    for row in ROWS:
        assert (row[0] in stored) != (tuple(row) in refused)
