"""Tests for WARC read/write round trips and capture assembly. All records are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from factmill.llm.captures import assemble_captures, with_originals
from factmill.llm.warc import read_warc, deduplicate_payloads, write_warc
from factmill.plans.workspace import written
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

_SCHEMA = (
    "record_id string, record_type string, date timestamp, target_uri string, concurrent_to array<string>, "
    "refers_to string, content_type string, declared_digest string, http_head binary, payload binary"
)
_DATE = datetime(2025, 3, 1, 23, 59, 58, tzinfo=UTC)


def _make_record(
    record_id, record_type, *concurrent_to, payload=b"", uri="https://example.com/é"
):
    content_type, http_head = (
        ("application/http", b"HTTP/1.1 200 OK\r\n\r\n")
        if record_type == "response"
        else (None, b"")
    )
    digest = (
        f"sha1:{hashlib.sha1(payload).hexdigest()}"
        if record_type == "response"
        else None
    )
    return (
        record_id,
        record_type,
        _DATE,
        uri,
        list(concurrent_to),
        None,
        content_type,
        digest,
        http_head,
        payload,
    )


def _table(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, _SCHEMA))


def test_warc_round_trip_preserves_records(spark, tmp_path):
    payloads = [
        b"",
        bytes(range(256)) * 30_000,
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "é😀".encode(),
    ]
    rows = [
        _make_record(f"urn:{i}", "response", payload=payload)
        for i, payload in enumerate(payloads)
    ]
    rows += [
        _make_record(
            "urn:m", "metadata", "urn:0", "urn:1", payload=b"a\r\n\r\nb", uri=None
        )
    ] * 2
    write_warc(_table(spark, rows), str(tmp_path))
    assert gzip.decompress(min(tmp_path.glob("*.warc.gz")).read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    # Simulate a partial file left by a failed task.
    (tmp_path / "part-00000000-lost.warc.gz").write_bytes(b"half")
    assert_same_rows(read_warc(spark, str(tmp_path)), rows)


def test_handles_null_fields_line_breaks_and_empty_input(spark, tmp_path):
    write_warc(
        _table(spark, [(None, None, None, "a\r\nWARC-Type: x", [None], *[None] * 5)]),
        str(tmp_path / "odd"),
    )
    (row,) = read_warc(spark, str(tmp_path / "odd")).collect()
    assert row.record_id.startswith("urn:uuid:") and row.date
    assert (row.record_type, *row[3:]) == (
        "resource",
        "a%0D%0AWARC-Type: x",
        [],
        None,
        None,
        None,
        b"",
        b"",
    )
    write_warc(_table(spark, []), str(tmp_path / "empty"))
    assert assemble_captures(read_warc(spark, str(tmp_path / "empty"))).isEmpty()


def test_reads_third_party_files_and_rejects_truncated_files(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Date: never\r\nContent-Type: text/plain;\r\n\tx=1\r\n"
    record += b"content-length: 4\r\n\r\nbody"
    (tmp_path / "a b.warc").write_bytes((record + b"\r\n\r\n") * 2)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert len({row.record_id for row in rows}) == 3
    assert {
        (row.record_type, row.date, row.content_type, bytes(row.payload))
        for row in rows
    } == {("resource", None, "text/plain; x=1", b"body")}
    (tmp_path / "cut.warc").write_bytes(record[:-1])
    with pytest.raises(Exception, match="cut.warc is cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_follows_links_in_both_directions_and_splits_oversized_captures(spark):
    rows = [
        *(
            _make_record("a", "response"),
            _make_record("a-request", "request", "a"),
            _make_record("a-2", "metadata", "a"),
        ),
        *[_make_record("a-1", "metadata", "a", "a-request", None)] * 2,
        *(
            _make_record("b", "revisit", "b-request"),
            _make_record("b-request", "request"),
            _make_record("b-1", "metadata", "b-request"),
        ),
        *(
            _make_record("c", "resource", "a"),
            _make_record("shared", None, "c", "b"),
            _make_record("lost", "request", "missing"),
        ),
        *(
            _make_record("hot", "response"),
            *(_make_record(f"hot-{i}", "metadata", "hot") for i in range(300)),
        ),
    ]
    captures_df = assemble_captures(_table(spark, rows), records_per_row=50)
    id_rows = captures_df.select(
        "capture_id", "part", *(f"{name}.record_id" for name in captures_df.columns[2:])
    ).collect()
    assert sorted(tuple(row) for row in id_rows if row[0] != "hot") == [
        ("a", 0, "a", ["a-request"], ["a-1", "a-2"], []),
        ("b", 0, "b", ["b-request"], ["b-1"], ["shared"]),
        ("c", 0, "c", [], [], []),
        ("lost", 0, None, ["lost"], [], []),
    ]
    hot_key_rows = [row for row in id_rows if row[0] == "hot"]
    assert [row[1] for row in hot_key_rows if row[2]] == [0] and max(
        len(row[4]) for row in hot_key_rows
    ) < 75
    assert sorted(record_id for row in hot_key_rows for record_id in row[4]) == sorted(
        f"hot-{i}" for i in range(300)
    )


def test_revisit_of_split_capture_includes_all_original_records(spark):
    rows = [
        _make_record("hot", "response"),
        *(_make_record(f"hot-{i}", "metadata", "hot") for i in range(300)),
    ]
    records_df = _table(spark, [*rows, _make_record("again", "revisit")]).withColumn(
        "refers_to", F.lit("hot")
    )
    revisit_df = with_originals(
        written(assemble_captures(records_df, records_per_row=50))
    ).filter("capture_id = 'again'")
    assert_same_rows(
        revisit_df.select(F.explode("original.metadata.record_id")),
        [(f"hot-{i}",) for i in range(300)],
    )


def test_large_duplicate_payloads_become_revisits_of_preferred_record(spark):
    payloads = {
        "1": b"x" * 1000,
        "3": b"x" * 1000,
        "2": b"x" * 1000,
        "4": b"y" * 999,
        "5": b"y" * 999,
        "6": b"z" * 1000,
    }
    records_df = _table(
        spark,
        [
            _make_record(record_id, "response", payload=payload)
            for record_id, payload in payloads.items()
        ],
    )
    deduplicated_df = written(deduplicate_payloads(records_df, prefer="record_id"))
    assert deduplicated_df.dtypes == records_df.dtypes
    captures_df = with_originals(
        written(assemble_captures(deduplicated_df))
    ).selectExpr(
        "capture_id",
        "response.record_type",
        "response.payload",
        "original.capture_id a",
        "original.response.payload b",
    )
    expected = [
        (record_id, "revisit", b"", "3", payloads[record_id]) for record_id in "12"
    ]
    assert_same_rows(
        captures_df,
        expected
        + [
            (record_id, "response", payloads[record_id], None, None)
            for record_id in "3456"
        ],
    )
