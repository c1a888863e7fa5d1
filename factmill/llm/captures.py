"""Group web archive (WARC) records into captures: a response with its requests and metadata.

Crawlers link the records of one transaction with WARC-Concurrent-To. The link direction varies by crawler and the
records may be in different files, so links are followed transitively in both directions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.graphs.reach import find_nearest_sources
from factmill.llm.tables import deduplicate_by_id, prepare_join_side
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

# Record types that contain or reference the fetched content.
CONTENT_TYPES = ("response", "revisit", "resource")


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Map each ``record_id`` reachable from a content record to the nearest content record, as ``capture_id``."""
    links = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    ).filter("other IS NOT NULL")
    edges = links.union(links.select("other", "record_id")).toDF("source", "target")
    content_nodes = records.filter(
        F.col("record_type").isin(*CONTENT_TYPES)
    ).selectExpr("record_id AS node")
    return find_nearest_sources(edges, content_nodes).selectExpr(
        "node AS record_id", "origin AS capture_id"
    )


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``part``, ``response``, ``requests``, ``metadata`` and ``others``.

    Records are nested with all their columns; only ``record_id``, ``record_type`` and ``concurrent_to`` are inspected.
    Each response, revisit or resource defines a capture. Other records are assigned to the nearest one, with ties going
    to the smallest id. A record linked to none becomes its own capture with a null response. A capture with more than
    ``records_per_row`` records is split across several rows, with the response in ``part`` 0. Ids are handled as in
    :func:`factmill.llm.tables.deduplicate_by_id`. ``records`` is read several times, so materialize records parsed from
    archives first.
    """
    records = deduplicate_by_id(records, "record_id")
    capture_ids = _assign_capture_ids(records)
    num_parts = F.ceil(F.count("*") / records_per_row).alias("parts")
    oversized_captures = prepare_join_side(
        written(capture_ids.groupBy("capture_id").agg(num_parts).filter("parts > 1"))
    )

    record_type = F.col("record.record_type")
    is_content = record_type.isin(*CONTENT_TYPES)
    part = F.when(is_content | F.col("parts").isNull(), 0).otherwise(
        F.pmod(F.xxhash64("record_id"), "parts")
    )
    assigned_records = (
        records.select("record_id", F.struct("*").alias("record"))
        .join(capture_ids, "record_id", "left")
        .withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    )

    def collect_sorted(condition: Column) -> Column:
        return F.array_sort(
            F.collect_list(F.when(condition, F.col("record"))),
            lambda a, b: F.when(a["record_id"] < b["record_id"], -1).otherwise(1),
        )

    return (
        skew_join(assigned_records, oversized_captures, ["capture_id"], "left")
        .groupBy("capture_id", part.cast("int").alias("part"))
        .agg(
            F.get(collect_sorted(is_content), 0).alias("response"),
            collect_sorted(record_type == "request").alias("requests"),
            collect_sorted(record_type == "metadata").alias("metadata"),
            collect_sorted(
                record_type.isNull()
                | ~record_type.isin(*CONTENT_TYPES, "request", "metadata")
            ).alias("others"),
        )
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original``: the capture a revisit refers to, or null for non-revisits and missing originals.

    If the original is split across several rows, the revisit gets one row per part, so no record is lost.
    ``captures`` is read several times.
    """
    refers_to = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    keyed = captures.select(
        F.struct("*").alias("capture"), refers_to.alias("refers_to")
    )
    originals = captures.selectExpr("capture_id AS refers_to", "struct(*) AS original")
    revisits = skew_join(
        keyed.filter("refers_to IS NOT NULL"), originals, ["refers_to"], "left"
    )
    combined = revisits.unionByName(
        keyed.filter("refers_to IS NULL"), allowMissingColumns=True
    )
    return combined.select("capture.*", "original")
