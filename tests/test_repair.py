"""Which rejected records are repaired, and that each enters the archive once."""

from __future__ import annotations

import os
from collections import Counter

from bytemeter import schemas
from bytemeter.functions.decode import rejected_records
from bytemeter.plans.repair import open_rejects, repair_rejects
from bytemeter.sources.live_archive import LiveArchive
from bytemeter.sources.streamed import StreamedTable
from tests.rows import feed, feed_rows

# Made-up faulty payloads, with the time and bytes they are repaired to.
REPAIRED = [
    ('{"bytes": "512", "timestamp": 5}', 5, 512),
    ('{"bytes": "-3"}', None, -3),
    ('{"timestamp": "7", "bytes": null}', 7, None),
    ('{"timestamp": "2024-03-07T00:27:55Z"}', 1709771275, None),
    ('{"timestamp": 1709988034693, "bytes": 1}', 1709988034, 1),
    ('{"timestamp": "1709988034693"}', 1709988034, None),
]
BEYOND_REPAIR = [
    '{"bytes": 1.5}', '{"bytes": "1.5"}', '{"bytes": " 5"}', '{"bytes": "05"}', '{"bytes": "99999999999999999999"}', '{"bytes": [1]}',
    '{"timestamp": "2024-02-30T00:00:00Z"}', '{"timestamp": "2024-03-07"}', '{"timestamp": -1}', '{"timestamp": "-1"}', '{"timestamp": true}',
    '{"timestamp": 9223372036854775807}', '{"bytes": "5"} trailing', "{oops", "", None, '["5"]', '{"bytes": 1.5, "timestamp": "5"}',
]


def test_records_are_repaired_once(spark, scratch):
    sent = feed_rows([[text for text, *_ in REPAIRED] + BEYOND_REPAIR + [REPAIRED[0][0]]])
    rejects = rejected_records(feed(spark, [*sent, sent[1]]))
    archive = LiveArchive(spark, os.path.join(scratch, "archive"))
    ledger = StreamedTable(spark, os.path.join(scratch, "ledger"), schemas.REPAIRED_RECORDS)
    archive.append(spark.createDataFrame([(1, "chat", "u1", "A", 1, 1970, 1, 1, 0)], schemas.ARCHIVE))
    for part in (rejects.where("offset < 2"), rejects, rejects):
        repair_rejects(part, archive, ledger)
    expected = Counter((time, used) for _, time, used in [*REPAIRED, REPAIRED[0]])
    assert Counter((r.timestamp, r.bytes) for r in ledger.read().collect()) == expected
    assert Counter((r.timestamp, r.bytes) for r in archive.read().collect()) == expected + Counter([(1, 1)])
    assert {r.hour for r in archive.read().where("timestamp = 1709988034").collect()} == {12}
    left = open_rejects(rejects, ledger).collect()
    assert Counter(r.value for r in left) == Counter(None if text is None else text.encode() for text in BEYOND_REPAIR)
