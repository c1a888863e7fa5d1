"""Store annotated posts partitioned by day, so that extractions can reuse the annotations without recomputing them."""

from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factmill.annotation.annotator import Annotator
from factmill.functions.times import utc_date
from factmill.plans.concurrency import run_in_parallel
from factmill.plans.sizing import estimate_size_bytes, ensure_parallelism
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written
from factmill.sources.outputs import KeyedTable, PartitionedTable

DAY_COLUMN = "received_day"
STORE_COLUMNS = ("revision_id", "revised_at", "sentences")
"""Columns that the store adds to each post, besides the day partition column."""

_REVISION_KINDS = ("edit", "delete")
# Broadcast the keys of change files up to this many bytes. Above that, use a Bloom filter of this many 64-bit words.
_FEW_CHANGES, _FILTER_WORDS = 32 * 2**20, 2**19


class AnnotationStore:
    """A merge-on-read table with one row per post: its input columns, ``received_day`` and ``sentences``.

    Each row tracks the revision it reflects, and a deleted post is kept as a tombstone without text. A merge can
    therefore tell which version is newer, which makes merges idempotent and independent of order and batching.
    Merges append changed rows to their day partitions, where they supersede the older rows at read time.
    """

    def __init__(self, spark: SparkSession, path: str, annotator: Annotator):
        self._annotator = annotator
        self.posts = PartitionedTable(spark, f"{path}/posts", DAY_COLUMN)
        self.set_aside = KeyedTable(
            spark, f"{path}/revisions_set_aside", ["revision_id"]
        )

    def read(self) -> DataFrame:
        """Return the current posts, excluding deleted ones. Filtering on ``received_day`` prunes partitions."""
        return self._current().filter(~F.col("deleted")).drop("deleted")

    def days(self, condition: Column) -> list[date]:
        """Return the stored days matching a condition on ``received_day``, using partition paths rather than rows."""
        posts_df = self.posts.read()
        partition_values = {
            path.split("/")[-2].removeprefix(f"{DAY_COLUMN}=")
            for path in posts_df.inputFiles()
        }
        partitions_df = posts_df.sparkSession.createDataFrame(
            pa.table({DAY_COLUMN: pa.array(partition_values, pa.string())})
        )
        # Use try_cast because the name of the null partition is not a valid date.
        days_df = partitions_df.select(
            F.col(DAY_COLUMN).try_cast("date").alias(DAY_COLUMN)
        )
        return sorted(day for (day,) in days_df.filter(condition).collect())

    def _current(self) -> DataFrame:
        base_df, changes_df = self.posts.read_layers()
        if changes_df is None:
            return base_df
        newest_first = Window.partitionBy(DAY_COLUMN, "post_id").orderBy(
            F.desc("revised_at"), F.desc("revision_id")
        )
        latest_df = (
            changes_df.withColumn("_age", F.row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )
        return latest_df.unionByName(_unchanged_rows(base_df, changes_df))

    def compact(self, changed_share: float = 0.25) -> None:
        """Rewrite the day partitions whose fraction of change rows exceeds ``changed_share``, without re-annotating."""
        base_df, changes_df = self.posts.read_layers()
        if changes_df is not None:
            change_flags_df = base_df.selectExpr(DAY_COLUMN, "0 AS changed").union(
                changes_df.selectExpr(DAY_COLUMN, "1")
            )
            to_compact_df = (
                change_flags_df.groupBy(DAY_COLUMN)
                .agg(F.avg("changed").alias("share"))
                .filter(F.col("share") > changed_share)
            )
            if days := [day for day, _ in to_compact_df.collect()]:
                self.posts.replace_partitions(
                    self._current().filter(F.col(DAY_COLUMN).isin(days))
                )

    def build(self, posts: DataFrame) -> None:
        """Deduplicate and annotate posts, then overwrite their day partitions. Other partitions are left untouched.

        Rebuilding a day discards its merged revisions. Merge them again to restore them.
        """
        deduplicated_df = posts.dropDuplicates(["post_id"]).withColumn(
            DAY_COLUMN, utc_date("received_at")
        )
        revision_defaults = {
            "revision_id": F.lit(None).cast("long"),
            "revised_at": F.lit(None).cast("timestamp"),
            "deleted": F.lit(False),
        }
        self.posts.replace_partitions(
            self._annotated(deduplicated_df.withColumns(revision_defaults))
        )

    def _annotated(self, posts: DataFrame) -> DataFrame:
        # The partitioned write needs rows ordered by day. Sort before annotating, while the rows are still small.
        return self._annotator.annotate(
            ensure_parallelism(posts, DAY_COLUMN, "post_id").sortWithinPartitions(
                DAY_COLUMN, "post_id"
            )
        )

    def merge(self, revisions_df: DataFrame) -> None:
        """Apply edits and deletions, keeping the latest revision per post by ``revised_at``, then ``revision_id``.

        Only changed posts are re-annotated and written, in a single commit. A day partition is compacted once enough
        of it has changed. Revisions with an unknown post or kind are quarantined in ``set_aside``.
        """
        matched_df = written(_posts_with_revisions(self._current(), revisions_df))
        run_in_parallel(
            matched_df.sparkSession,
            partial(self._apply, matched_df),
            partial(self._set_aside, revisions_df, matched_df),
        )

    def _apply(self, named: DataFrame) -> None:
        changed_df = named.filter("_is_newer").drop("_is_newer")
        if not changed_df.isEmpty():
            self.posts.append(self._annotated(changed_df))
            self.compact()

    def _set_aside(self, revisions_df: DataFrame, named: DataFrame) -> None:
        joined_df = skew_join(
            revisions_df,
            named.select("post_id", F.lit(True).alias("known")),
            ["post_id"],
            "left",
        )
        reason = F.when(
            ~F.col("kind").isin(*_REVISION_KINDS).eqNullSafe(True), "unknown_kind"
        ).when(F.col("known").isNull(), "unknown_post")
        self.set_aside.upsert(
            joined_df.withColumn("reason", reason).dropna(subset="reason").drop("known")
        )


def _unchanged_rows(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the base rows that no change supersedes. Annotations are large, so only possible matches are shuffled."""
    keys_df = changes_df.select(DAY_COLUMN, "post_id")
    if estimate_size_bytes(changes_df) <= _FEW_CHANGES:
        return base_df.join(F.broadcast(keys_df), keys_df.columns, "left_anti")
    changed_partitions = {path.split("/")[-2] for path in changes_df.inputFiles()}
    word_index = F.pmod(
        F.xxhash64("post_id"), F.lit(_FILTER_WORDS // len(changed_partitions) + 1)
    ).alias("_word")
    bit_mask = (
        "(shiftleft(1L, hash(post_id) & 63) | shiftleft(1L, hash(post_id, 1) & 63))"
    )
    bloom_filter_df = keys_df.groupBy(DAY_COLUMN, word_index).agg(
        F.expr(f"bit_or({bit_mask}) AS _marks")
    )
    joined_df = base_df.select("*", word_index).join(
        F.broadcast(bloom_filter_df), [DAY_COLUMN, "_word"], "left"
    )
    maybe_changed = F.expr(f"~coalesce(_marks, 0) & {bit_mask} = 0")
    unchanged_df = (
        joined_df.filter(maybe_changed)
        .join(keys_df, keys_df.columns, "left_anti")
        .unionByName(joined_df.filter(~maybe_changed))
    )
    return unchanged_df.drop("_word", "_marks")


def _posts_with_revisions(stored_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Join stored posts to their latest revision. Where ``_is_newer`` is true, the row is the post's next version."""
    version = F.struct("revised_at", "revision_id")
    valid_revision = F.when(
        F.col("kind").isin(*_REVISION_KINDS),
        F.struct(version.alias("version"), "kind", "text"),
    )
    latest_revisions_df = revisions_df.groupBy("post_id").agg(
        F.max(valid_revision).alias("winner")
    )
    is_newer = F.col("winner").isNotNull() & (
        F.col("revision_id").isNull() | (F.col("winner.version") > version)
    )
    matched_df = (
        stored_df.drop("sentences")
        .join(latest_revisions_df, "post_id")
        .withColumn("_is_newer", is_newer)
    )
    return matched_df.withColumns(_revised_columns()).drop("winner")


def _revised_columns() -> dict[str, Column]:
    is_deleted = F.col("winner.kind") == "delete"
    return {
        "text": F.when(~is_deleted, F.col("winner.text")),
        "revision_id": F.col("winner.version.revision_id"),
        "revised_at": F.col("winner.version.revised_at"),
        "deleted": is_deleted,
    }
