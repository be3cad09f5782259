"""CSV and landed-event sources."""

import collections
import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from plume.plans import ingest
from plume.schema import POST_SCHEMA
from plume.session import new_work_path
from plume.sources.csv import csv_records, read_large_posts_csv, read_posts_csv, write_posts_csv
from plume.sources.events import classify_events, event_posts, rejected_lines, scan_events
from plume.tables import read_table

T0 = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)


def test_csv_round_trip_keeps_quotes_newlines_and_padding(spark):
    rows = [
        (1, T0, 10, 'say "hi", ok'),
        (2, None, None, ""),
        (3, T0, 11, "  lead\r\nand\rcr\ttab trail  "),
        (4, T0, 12, None),
        (5, T0, 13, "héllo 😀​"),
        (6, T0, 14, "   "),
    ]
    df = spark.createDataFrame(rows, POST_SCHEMA)
    path = new_work_path(spark, "t-csv")
    write_posts_csv(df, path, files=3)
    back = {r["author_id"]: tuple(r) for r in read_posts_csv(spark, path).collect()}
    for r in rows:
        expected = r[:3] + ((None if r[3] == "" else r[3]),)
        assert back[r[0]] == expected


def test_csv_malformed_rows_dropped_and_count_agrees(spark):
    path = new_work_path(spark, "t-bad-csv")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("author_id,tweet_created_at,tweet_id,tweet_text\n")
        f.write('1,2026-03-02T00:00:00.000000Z,5,"ok, fine"\n')
        f.write("x2,2026-03-02T00:00:00.000000Z,6,bad author\n")
        f.write("3,yesterday,7,bad time\n")
        f.write("4,,,empty fields are not malformed\n")
    df = read_posts_csv(spark, path, drop_malformed=True)
    assert df.count() == 2
    assert df.select("tweet_id").count() == 2
    assert sorted(r["author_id"] for r in df.collect()) == [1, 4]


def test_one_large_csv_file_is_read_by_many_tasks(spark, sf001):
    path = new_work_path(spark, "t-large-csv")
    write_posts_csv(spark.read.parquet(os.path.join(sf001, "tweets.parquet")).coalesce(1), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        # blocks of a few posts, so that many begin inside a quoted field
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert spark.read.text(path).rdd.getNumPartitions() > 50
        split = read_large_posts_csv(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
    assert collections.Counter(map(tuple, split)) == collections.Counter(map(tuple, read_posts_csv(spark, path).collect()))


def test_large_csv_with_other_line_ends_and_bad_rows(spark):
    path = new_work_path(spark, "t-large-bad-csv")
    os.makedirs(path)
    # made up for the test: Windows line ends, a blank line, a quoted blank line and an id that is no number
    rows = ["author_id,tweet_created_at,tweet_id,tweet_text", '1,,2,"a\n\n""b"""', "", "x,,3,bad", "4,,5,plain"]
    with open(os.path.join(path, "part.csv"), "w", newline="") as f:
        f.write("\r\n".join(rows) + "\r\n")
    assert csv_records(spark, path).count() == 3
    kept = read_large_posts_csv(spark, path, drop_malformed=True)
    assert sorted((r.author_id, r.tweet_id, r.tweet_text) for r in kept.collect()) == [(1, 2, 'a\n\n"b"'), (4, 5, "plain")]
    assert kept.count() == 2


# Landed lines made up for the test: a good event, a blank keep-alive, a disconnect notice,
# truncated JSON, a numeric id, an unknown author and a zone-less time.
LINES = [
    '{"data":{"author_id":"7","created_at":"2022-03-01T10:00:00.000Z","id":"1500000000000000001","text":" hi \\n"}}',
    "   ",
    '{"errors":[{"title":"operational-disconnect"}]}',
    '{"data": {"id": "12"',
    '{"data":{"author_id":"7","created_at":"2022-03-01T10:00:00.000Z","id":1500000000000000002,"text":"num"}}',
    '{"data":{"author_id":"unknown","created_at":"2022-03-01T10:00:00.000Z","id":"3","text":"x"}}',
    '{"data":{"author_id":"8","created_at":"2022-03-01 10:00:00","id":"4"}}',
    '{"data":{"author_id":"8","created_at":"soon","id":"5","text":"t"}}',
    '{"data":{"author_id":"8","created_at":"2022-03-01T10:00:00Z","id":"99999999999999999999","text":"t"}}',
    '{"data":"not an object"}',
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(T0, line) for line in LINES], "landed_at timestamp, line string")


def test_event_posts(lines):
    got = {r["tweet_id"]: r for r in event_posts(lines).collect()}
    assert set(got) == {1500000000000000001, 1500000000000000002, 4}
    assert got[1500000000000000001]["tweet_text"] == " hi"
    assert got[1500000000000000001]["author_id"] == 7
    assert got[4]["tweet_text"] is None
    assert got[4]["tweet_created_at"] == dt.datetime(2022, 3, 1, 10, 0)


def test_rejected_lines_with_reasons(lines):
    got = sorted((r["line"], r["reason"]) for r in rejected_lines(lines).collect())
    reasons = collections.Counter(r for _, r in got)
    assert reasons == {"no_data": 2, "not_json": 1, "bad_author_id": 1, "bad_created_at": 1, "bad_id": 1}


def test_scan_skips_blank_lines(lines):
    rows = scan_events(lines).collect()
    assert len(rows) == len(LINES) - 1
    assert sum(r["is_event"] for r in rows) == 6


def _python_ingest(rows):
    """The ingest rules restated with Python's json module."""
    out = collections.Counter()
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
    for landed, line in rows:
        if line is None or line.strip() == "" or not line.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85   "):
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        data = obj.get("data") if isinstance(obj, dict) else None
        if not isinstance(data, dict):
            continue

        def as_id(v):
            s = str(v) if isinstance(v, int) and not isinstance(v, bool) else v
            return int(s) if isinstance(s, str) and s.isascii() and s.isdigit() and int(s) < 2**63 else None

        tid, aid, created = as_id(data.get("id")), as_id(data.get("author_id")), data.get("created_at")
        if tid is None or aid is None or not isinstance(created, str) or not iso.match(created):
            continue
        text = data.get("text")
        text = None if text is None else text.rstrip()
        out[(aid, tid, text or None)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ingest_matches_python_json(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = [(r["landed_at"], r["line"]) for r in read_table(spark, data, "tweet_events").collect()]
    got = collections.Counter(
        (r["author_id"], r["tweet_id"], r["tweet_text"]) for r in ingest.ingest_events_to_csv(spark, data).collect()
    )
    assert got == _python_ingest(raw)


def test_quarantine_and_posts_cover_non_blank_lines(spark, sf01):
    lines = read_table(spark, sf01, "tweet_events")
    non_blank = lines.where(F.trim("line") != "").count()
    assert ingest.quarantine_bad_events(spark, sf01).count() + ingest.ingest_events_to_csv(spark, sf01).count() == non_blank


def test_bounded_ingest_takes_first_n(spark, sf01):
    assert ingest.bounded_ingest(spark, sf01, n=100).count() == 100
    everything = ingest.bounded_ingest(spark, sf01).count()
    assert everything == ingest.ingest_events_to_csv(spark, sf01).count()


def test_lines_must_be_one_json_object(spark):
    """Lines made up for the test: each almost a valid event."""
    data = '"data": {"author_id": "1", "created_at": "2026-03-02T10:00:00.000Z", "id": "7", "text": "hi"}'
    cases = {
        f"{{{data}}}": None,
        f'{{{data}, "matching_rules": "odd", "includes": 3}}': None,
        f"{{{data}}} trailing": "not_json",
        f"{{{data}}} {{{data}}}": "not_json",
        f"{{{data}}}, {{{data}}}": "not_json",
        f"{{{data}}}".replace('"', "'"): "not_json",
        f"[{{{data}}}]": "not_json",
        '{"data": 5}': "no_data",
        f"{{{data}}}".replace('"7"', '"7\\n"'): "bad_id",
        f"{{{data}}}".replace("000Z", "000Z\\n"): "bad_created_at",
    }
    table = spark.createDataFrame([(line,) for line in cases], "line string")
    classified = classify_events(table)
    assert {r["line"]: r["reason"] for r in classified.collect()} == cases
    assert {r["line"]: r["is_event"] for r in classified.collect()} == {k: v not in ("not_json", "no_data") for k, v in cases.items()}
    assert classified._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_progress_ends_with_the_current_total(spark, sf001):
    total = event_posts(spark.read.parquet(f"{sf001}/tweet_events.parquet")).count()
    assert [r.rows_ingested for r in ingest.ingest_progress(spark, sf001).collect()] == [total]
    marks = sorted(r.rows_ingested for r in ingest.ingest_progress(spark, sf001, every=100).collect())
    assert marks == sorted({*range(100, total + 1, 100), total})


def test_export_reports_the_running_count(spark, sf001, caplog, monkeypatch):
    monkeypatch.setattr(ingest, "PROGRESS_EVERY", 50)
    with caplog.at_level("INFO"):
        posts = ingest.ingest_events_to_csv(spark, sf001).count()
    assert [r.args[0] for r in caplog.records if r.msg == "ingested %d posts"] == list(range(50, posts + 1, 50))
