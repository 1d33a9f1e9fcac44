"""Decoding device records: which payloads decode, and to what."""

from __future__ import annotations

import pytest

from bytemeter.functions.decode import decode_messages, rejected_records, with_decoded
from tests.rows import feed, feed_rows

CASES = [
    # (payload, rejected, decoded fields or None)
    ('{"timestamp": 5, "app": "chat", "id": "u1", "antenna_id": "A", "bytes": 7, "model": "X"}', False, (5, "chat", "u1", "A", 7)),
    ('{"id": "u1"}', False, (None, None, "u1", None, None)),
    ('{"Timestamp": 5, "app": "chat"}', False, (None, "chat", None, None, None)),
    ('{"timestamp": null, "bytes": null, "app": null}', False, (None, None, None, None, None)),
    ('{"app": "f\\u00fatbol", "id": " U1 "}', False, (None, "fútbol", " U1 ", None, None)),
    ('{"bytes": -9223372036854775808}', False, (None, None, None, None, -9223372036854775808)),
    ('{"timestamp": 0}', False, (0, None, None, None, None)),
    ('{"timestamp": 253402300799}', False, (253402300799, None, None, None, None)),
    ("", True, None),
    ("   ", True, None),
    (None, True, None),
    ("{oops", True, None),
    ("ERROR device u1 reboot", True, None),
    ('[{"timestamp": 5}]', True, None),
    ("null", True, None),
    ('{"bytes": "5"}', True, None),
    ('{"bytes": 1.5}', True, None),
    ('{"bytes": 5.0E2}', True, None),
    ('{"bytes": 99999999999999999999}', True, None),
    ('{"timestamp": "2024-03-07T00:27:55Z"}', True, None),
    ('{"timestamp": 1709988034693}', True, None),
    ('{"timestamp": -1}', True, None),
    ('{app: "chat"}', True, None),
    ("{'app': 'chat'}", True, None),
    ('{"timestamp": 1, "id": "u1', True, None),
    # made-up text after the object
    ('{"bytes": 1} trailing', True, None),
    ('{"bytes": 1}{"bytes": 2}', True, None),
    ('{"bytes": 1}]', True, None),
    ('{"bytes": 1}}', True, None),
    ('{"bytes": 1},"last":1', True, None),
    ('{"bytes": 1}],"y":[1', True, None),
    (' {"bytes": 1} ', False, (None, None, None, None, 1)),
]


@pytest.fixture(scope="module")
def records(spark):
    return feed(spark, feed_rows([[c[0] for c in CASES]]))


def test_each_payload(spark, records):
    got = with_decoded(records).orderBy("offset").collect()
    for row, (payload, rejected, fields) in zip(got, CASES):
        assert row.rejected is rejected, payload
        if fields is not None:
            assert (row.timestamp, row.app, row.id, row.antenna_id, row.bytes) == fields, payload


def test_every_record_is_decoded_or_rejected_once(spark, records):
    decoded = decode_messages(records).count()
    rejected = rejected_records(records)
    assert decoded + rejected.count() == records.count()
    assert decoded == sum(1 for c in CASES if not c[1])
    assert rejected.columns == ["topic", "partition", "offset", "kafka_time", "value"]


def test_invalid_utf8_is_rejected(spark):
    rows = feed_rows([["x"]])
    bad = [(o, p, t, k, key, b'{"app": "\xff"}') for o, p, t, k, key, _ in rows]
    assert rejected_records(feed(spark, bad)).count() == 1
