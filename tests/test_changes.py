"""Change-feed merging, request validation and record numbering on hand-built rows."""

import datetime as dt
from quill.operators import text as TX

T = dt.datetime


def files_df(spark, rows):
    return spark.createDataFrame(rows, "path string, text string, size_bytes long, modified_at timestamp")


def events_df(spark, rows):
    return spark.createDataFrame(rows, "event_id long, path string, event_type string, event_time timestamp, text string")


def test_record_numbering_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(TX, "RECORD_BLOCK_BYTES", 7)
    rows = []
    offset = 0
    for i, line in enumerate(["a", "", "bb", "ccc", "", "dddd", "e", "ffffff", "g"]):
        rows.append(("big/f.log", "f.log", offset, line))
        offset += len(line) + 1
    rows += rows[2:5]  # overlapping reads repeat some records
    rows.append(("small/g.log", "g.log", 0, "only"))
    df = spark.createDataFrame(rows, "path string, doc string, line_offset long, line string")
    got = sorted((r.path, r.line_offset, r.line_no) for r in TX.number_records(df).collect())
    expected_lines = [l for l in ["a", "", "bb", "ccc", "", "dddd", "e", "ffffff", "g"]]
    offsets, n, exp = 0, 0, []
    for line in expected_lines:
        if line:
            n += 1
            exp.append(("big/f.log", offsets, n))
        offsets += len(line) + 1
    exp.append(("small/g.log", 0, 1))
    assert got == sorted(exp)
