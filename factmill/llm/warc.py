"""Read and write web archives in the WARC format (ISO 28500).

A *records* DataFrame has the columns ``record_id``, ``record_type``, ``date``, ``target_uri``, ``concurrent_to`` (an
array of record ids), ``refers_to``, ``content_type``, ``declared_digest``, ``http_head`` and ``payload``. The last two
are binary and form the record's content block; ``http_head`` includes its terminating blank line. Python tasks only
stream bytes to and from files; headers are serialized and parsed with Spark expressions.
"""

import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.llm.tables import prepare_join_side
from factmill.llm.task_files import (
    MANIFEST,
    attempt_file_name,
    create_file,
    resolve_output_folder,
)
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written
from factmill.sources.files import exists, get_arrow_fs_and_path, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS

_RAW_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["place", "header", "http_head", "payload"], pa.binary())
)
_BATCH_BYTES = 4 * 2**20


def _bytes_or_empty(name: str) -> Column:
    return F.coalesce(name, F.lit(b""))


def deduplicate_payloads(
    records: DataFrame, prefer: str, min_bytes: int = 1000
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes``.

    Among responses with identical payloads, keep the one with the highest value in the ``prefer`` column, breaking ties
    by highest record id. The others become revisit records that refer to it and declare its digest.
    """
    large_responses = records.filter(
        (F.col("record_type") == "response") & (F.length("payload") >= min_bytes)
    )
    digests = written(
        large_responses.select(
            "record_id",
            F.col(prefer).alias("rank"),
            F.sha2("payload", 256).alias("digest"),
        )
    )
    originals = digests.groupBy("digest").agg(
        F.max(F.struct("rank", "record_id"))["record_id"].alias("original")
    )
    duplicates = skew_join(digests, originals, ["digest"]).filter(
        "record_id != original"
    )
    revisits = prepare_join_side(written(duplicates.select("record_id", "original")))
    updates = {
        "record_type": F.lit("revisit"),
        "refers_to": revisits["original"],
        "declared_digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "payload": F.lit(b""),
    }
    is_duplicate = revisits["original"].isNotNull()
    joined = records.join(revisits, "record_id", "left")
    updated = joined.withColumns(
        {
            name: F.when(is_duplicate, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    return updated.drop(revisits["original"])


def _header_line(name: str, value: Column) -> Column:
    """Format a header line, or return null for a null value. Line breaks in the value are percent-encoded."""
    escaped = F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    return F.concat(F.lit(f"{name}: "), escaped, F.lit("\r\n"))


def _serialize_record() -> Column:
    def wrap_uri(uri: Column) -> Column:
        return F.concat(F.lit("<"), uri, F.lit(">"))

    utc_timestamp = F.expr(
        "timestampadd(SECOND, unix_seconds(coalesce(date, now())), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    computed_digest = F.when(
        F.col("record_type") == "response",
        F.concat(F.lit("sha1:"), F.sha1(_bytes_or_empty("payload"))),
    )
    header = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        _header_line("WARC-Type", F.coalesce("record_type", F.lit("resource"))),
        _header_line(
            "WARC-Record-ID",
            wrap_uri(F.coalesce("record_id", F.expr("concat('urn:uuid:', uuid())"))),
        ),
        _header_line(
            "WARC-Date",
            F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")),
        ),
        _header_line("WARC-Target-URI", F.col("target_uri")),
        F.transform(
            "concurrent_to",
            lambda record_id: _header_line("WARC-Concurrent-To", wrap_uri(record_id)),
        ),
        _header_line("WARC-Refers-To", wrap_uri(F.col("refers_to"))),
        _header_line(
            "WARC-Profile", F.when(F.col("record_type") == "revisit", _REVISIT_PROFILE)
        ),
        _header_line(
            "WARC-Payload-Digest", F.coalesce("declared_digest", computed_digest)
        ),
        _header_line("Content-Type", F.col("content_type")),
        _header_line(
            "Content-Length",
            (
                F.length(_bytes_or_empty("http_head"))
                + F.length(_bytes_or_empty("payload"))
            ).cast("string"),
        ),
        F.lit("\r\n"),
    )
    return F.concat(
        header.cast("binary"),
        _bytes_or_empty("http_head"),
        _bytes_or_empty("payload"),
        F.lit(b"\r\n\r\n"),
    )


def write_warc(records: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write one ``.warc.gz`` file per non-empty partition, with each record in its own gzip member.

    A null HTTP head or payload is written as empty. A null id, type or date defaults to a new UUID, 'resource' and the
    current time respectively; other null fields are omitted. Fails if the folder already has a manifest.
    """
    folder = resolve_output_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches, None)) is None:
            return
        name = attempt_file_name(TaskContext.get().partitionId(), ".warc.gz")
        with create_file(f"{folder}/{name}") as file:
            while batch is not None:
                for record in batch["record"]:
                    file.write(
                        zlib.compress(
                            record.as_buffer(), compression_level, _GZIP_WBITS
                        )
                    )
                batch = next(batches, None)
        yield pa.record_batch({"file": [name]})

    manifest = records.select(_serialize_record().alias("record")).mapInArrow(
        write_partition, "file string"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def _read_raw_records(uri: str) -> Iterator[tuple[bytes, bytes, bytes, bytes]]:
    fs, path = get_arrow_fs_and_path(uri)
    with io.BufferedReader(fs.open_input_stream(path), 2**16) as stream:
        for record_idx, version_line in enumerate(filter(bytes.strip, stream)):
            lines = []
            while (line := stream.readline()).strip(b"\r\n"):
                lines.append(line)
            header = b"".join(lines)
            length_match = (
                _CONTENT_LENGTH.search(header)
                if version_line.startswith(b"WARC/")
                else None
            )
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise ValueError(
                    f"Record {record_idx} of {uri} is cut short or is no WARC record."
                )
            blank_line = (
                _HEADER_END.search(block) if _HTTP_CONTENT_TYPE.search(header) else None
            )
            payload_start = blank_line.end() if blank_line else 0
            yield f"{uri}#{record_idx}".encode(), header, block[:payload_start], block[
                payload_start:
            ]


def _read_raw_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for record in _read_raw_records(uri):
            buffer.append(record)
            buffered_bytes += sum(map(len, record))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), _RAW_RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), _RAW_RECORD_SCHEMA)


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    folder = qualify_path(spark, folder)
    if exists(spark, manifest_path := f"{folder}/{MANIFEST}"):
        return spark.read.parquet(manifest_path).select(
            F.concat(F.lit(f"{folder}/"), "file").alias("path")
        )
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the files in a folder's manifest, or all ``.warc`` and ``.warc.gz`` files if it has none.

    A missing record id defaults to the file URI plus the record's index, and an unparseable date becomes null. A
    truncated file fails the job.
    """
    paths = _list_archive_paths(spark, folder)
    raw_records = paths.repartition(max(paths.count(), 1)).mapInArrow(
        _read_raw_batches,
        "place binary, header binary, http_head binary, payload binary",
    )
    unfolded_header = F.regexp_replace(
        F.make_valid_utf8(F.col("header").cast("string")), r"\r?\n[ \t]+", " "
    )
    fields = F.transform(
        F.split(unfolded_header, "\n"),
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t\r<>")).alias(
                "value"
            ),
        ),
    )

    def get_headers(name: str) -> Column:
        return F.filter("fields", lambda field: field["name"] == name)["value"]

    def get_header(name: str) -> Column:
        return F.get(get_headers(name), 0)

    return raw_records.withColumn("fields", fields).select(
        F.coalesce(get_header("warc-record-id"), F.col("place").cast("string")).alias(
            "record_id"
        ),
        get_header("warc-type").alias("record_type"),
        F.try_to_timestamp(get_header("warc-date")).alias("date"),
        get_header("warc-target-uri").alias("target_uri"),
        get_headers("warc-concurrent-to").alias("concurrent_to"),
        get_header("warc-refers-to").alias("refers_to"),
        get_header("content-type").alias("content_type"),
        get_header("warc-payload-digest").alias("declared_digest"),
        "http_head",
        "payload",
    )
