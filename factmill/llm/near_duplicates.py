"""Near-duplicate document clustering using bottom-k sketches.

A single hash function maps each word shingle to 64 bits, and a document's sketch is its ``k`` smallest hashes (Broder,
"On the resemblance and containment of documents", 1997). Posting lists of the sketch hashes generate candidate pairs,
the ``k`` smallest hashes of a pair's union estimate its Jaccard similarity, and the full shingle sets verify it.

Large groups are never compared all-pairs. Documents with identical shingle sets are collapsed to one representative.
In a long posting list, each member is compared only with a leader, which resolves a group of near duplicates in linear
time. Any remaining links are then found by an exact pass over the full shingle sets of the members of long lists.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmill.graphs.components import connected_components
from factmill.llm.tables import (
    deduplicate_by_id,
    limit_arrow_batch_size,
    prepare_join_side,
    anti_join,
)
from factmill.llm.words import (
    WHITESPACE_TRANSLATION,
    GOLDEN_GAMMA,
    Words,
    as_lists,
    counts_to_offsets,
    concat_ranges,
    mix64,
    rebatch_by_text_size,
)
from factmill.plans.skew import skew_join, salted_join
from factmill.plans.workspace import written


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    A pair with Jaccard similarity exactly ``threshold`` is rejected by the sketch estimate with probability at most
    ``miss_probability``, and far less often for more similar pairs. Posting lists with up to ``short_list`` members
    emit all their pairs as candidates. ``short_list`` affects performance only, never the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-6
    short_list: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingles and sketches must not be empty."
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of hashes in a full union sketch that a pair must share to proceed to exact verification."""
        k, p = self.sketch_size, self.threshold
        binomial_cdf = itertools.accumulate(
            math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
            for hits in range(k + 1)
        )
        return max(
            1, sum(probability <= self.miss_probability for probability in binomial_cdf)
        )

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether two sets sharing ``overlap`` elements meet the Jaccard threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            overlap.cast("long") * ratio.denominator
            >= (size_a.cast("long") + size_b - overlap) * ratio.numerator
        )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words(texts, WHITESPACE_TRANSLATION)
    # Zero-pad each text so shingles never cross into the next one and a short text still fills a single shingle.
    starts = counts_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    combined = padded[:-width].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset - width]
    hashes = mix64(combined).view(np.int64)
    for start, count in zip(
        starts.tolist(), np.maximum(words.counts - width + 1, words.counts > 0).tolist()
    ):
        sorted_hashes = np.sort(hashes[start : start + count])
        yield np.concatenate(
            (
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )


def sketch(docs: DataFrame, shingle_words: int, size: int | None) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a shingle set ``digest`` and the ``size`` smallest ``hashes`` (all if None)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = list(_shingle_sets(batch["text"], shingle_words))
            sketches = [hashes[:size] for hashes in shingle_sets]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "digest",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column(
                    "hashes",
                    as_lists(
                        np.concatenate(sketches),
                        counts_to_offsets(list(map(len, sketches))),
                    ),
                )
            )

    sketch_schema = StructType.fromDDL(
        "n_shingles long, digest binary, hashes array<long>"
    )
    return limit_arrow_batch_size(docs).mapInArrow(
        sketch_batches, StructType([*docs.drop("text").schema, *sketch_schema])
    )


def _with_suffix_length(postings: DataFrame, *frequency_cols: str) -> DataFrame:
    """Add ``left``, the number of a document's values at or after this one in a global rarest-first order.

    If this is the first value two documents share, their overlap is at most the smaller of their suffix lengths. The
    bound holds for any global order, but putting rare values first produces fewer candidate pairs.
    """
    reverse_window = Window.partitionBy("doc_id").orderBy(
        *map(F.desc, frequency_cols), "value"
    )
    return postings.withColumn("left", F.row_number().over(reverse_window))


def _shared(postings: DataFrame) -> DataFrame:
    """Keep postings whose ``value`` occurs in multiple documents, adding the document frequency as ``holders``."""
    doc_frequencies = (
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return skew_join(postings, doc_frequencies, ["value"])


def _build_posting_lists(sketches: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return postings (``value``, ``doc_id``), each with the length of its posting list as ``holders``.

    Prefix filtering indexes a document only under values that could be the rarest one it shares with a match. This
    keeps it out of the posting lists for common passages, unless they make up much of the document.
    """
    postings = sketches.select(
        "doc_id", F.size("hashes").alias("retained"), F.explode("hashes").alias("value")
    )
    in_prefix = (
        F.col("left") * config.sketch_size >= F.col("retained") * config.least_agreement
    )
    return written(
        _shared(
            written(
                _with_suffix_length(_shared(postings), "holders")
                .filter(in_prefix)
                .select("value", "doc_id")
            )
        )
    )


def _assign_leaders(long_lists: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Assign each member of a long posting list a ``leader``: the document that is most typical in most of its lists.

    Typicality is the cosine similarity between a shingle set and the sum of all sets. Among near duplicates it is
    highest for their common original, and among texts sharing a passage, for the one with the least other content.
    """
    postings = _shared(
        shingle_sets.select("doc_id", "n_shingles", F.explode("hashes").alias("value"))
    )
    typicality = (F.sum("holders") / F.sqrt(F.max("n_shingles"))).alias("typicality")
    scored = long_lists.join(postings.groupBy("doc_id").agg(typicality), "doc_id")
    leaders = scored.groupBy("value").agg(
        F.max(F.struct("typicality", "doc_id"))["doc_id"].alias("leader")
    )
    with_leaders = skew_join(long_lists, leaders, ["value"])
    return written(
        with_leaders.groupBy("doc_id").agg(
            F.mode("leader", deterministic=True).alias("leader")
        )
    )


def _with_follower_groups(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Add each follower's component (``group``), its follower count (``group_size``) and the leader's component (``camp``)."""
    for join_key, output_col in (("doc_id", "group"), ("leader", "camp")):
        followers = skew_join(
            followers, components.toDF(join_key, output_col), [join_key], "left"
        )
        followers = followers.withColumn(output_col, F.coalesce(output_col, join_key))
    followers = written(followers)
    return skew_join(
        followers,
        followers.groupBy("group").agg(F.count("*").alias("group_size")),
        ["group"],
    )


def _cross_group_candidates(
    shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return all pairs from different groups that could meet the threshold on shingles found in multiple groups.

    This is the positional prefix filter of Xiao et al., "Efficient similarity joins for near duplicate detection"
    (2008), which has no false negatives. Shingles that span leader components (``camp``), such as boilerplate, sort
    last so they do not generate pairs between two large clusters. Pairs are probed from the smaller group, so members
    of the largest group in a posting list are never joined with each other.
    """
    size = F.col("n_shingles")
    suffix_length = F.col("left")
    postings = shingle_sets.select(
        "doc_id",
        size,
        "group",
        "group_size",
        "camp",
        F.explode("hashes").alias("value"),
    )
    cross_group_shingles = (
        postings.groupBy("value", "camp")
        .agg(
            F.count("*").alias("n"),
            F.min("group").alias("lowest"),
            F.max("group").alias("highest"),
        )
        .groupBy("value")
        .agg(
            F.sum("n").alias("holders"),
            (F.sum("n") - F.max("n")).alias("strangers"),
            (F.min("lowest") < F.max("highest")).alias("crosses"),
        )
        .filter("crosses")
    )
    prefix_postings = written(
        _with_suffix_length(
            skew_join(postings, cross_group_shingles, ["value"]), "strangers", "holders"
        )
        .filter(config.reached(suffix_length, size, suffix_length))
        .select(
            "value",
            "doc_id",
            size,
            suffix_length,
            F.struct("group_size", "group").alias("standing"),
        )
    )
    list_stats = prefix_postings.groupBy("value").agg(
        F.min(size).alias("smallest"), F.max("standing").alias("largest")
    )
    viable_postings = written(
        skew_join(prefix_postings, list_stats, ["value"]).filter(
            config.reached(suffix_length, size, F.col("smallest"))
        )
    )
    doc_struct = F.struct("doc_id", size, suffix_length, "standing")
    probe_postings = viable_postings.filter("standing < largest").select(
        "value", doc_struct.alias("a")
    )
    return (
        salted_join(
            probe_postings,
            viable_postings.select("value", doc_struct.alias("b")),
            ["value"],
        )
        .filter("a.standing < b.standing")
        .filter(
            config.reached(
                F.least("a.left", "b.left"),
                F.col("a.n_shingles"),
                F.col("b.n_shingles"),
            )
        )
        .selectExpr("a.doc_id AS a", "b.doc_id AS b")
    )


def _with_shingle_hashes(pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = skew_join(
            pairs,
            shingle_sets.selectExpr(f"doc_id AS {side}", f"hashes AS of_{side}"),
            [side],
        )
    return pairs


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Filter pairs by their union sketch estimate, then by the exact Jaccard similarity of their full shingle sets."""
    pairs = written(
        pairs.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )
    if pairs.isEmpty():
        return pairs
    intersection = F.array_intersect("of_a", "of_b")
    union_sketch = F.slice(
        F.sort_array(F.array_union("of_a", "of_b")), 1, config.sketch_size
    )
    sketch_overlap = F.size(F.array_intersect(union_sketch, intersection))
    likely_pairs = (
        _with_shingle_hashes(
            pairs,
            shingle_sets.withColumn("hashes", F.slice("hashes", 1, config.sketch_size)),
        )
        .filter(
            sketch_overlap * config.sketch_size
            >= F.size(union_sketch) * config.least_agreement
        )
        .select("a", "b")
    )
    verified_pairs = _with_shingle_hashes(likely_pairs, shingle_sets).filter(
        config.reached(F.size(intersection), F.size("of_a"), F.size("of_b"))
    )
    return written(verified_pairs.select("a", "b"))


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Map each linked ``node`` to the smallest id in its ``component``, given documents with distinct shingle sets."""
    postings = _build_posting_lists(sketches, config)
    is_short = F.col("holders") <= config.short_list
    # Re-read the texts to compute full shingle sets, but only for documents that share a posting list.
    candidate_docs = written(
        postings.groupBy("doc_id").agg(F.bool_or(~is_short).alias("crowded"))
    )
    shingle_sets = written(
        sketch(
            texts.join(prepare_join_side(candidate_docs), "doc_id"),
            config.shingle_words,
            None,
        )
    )

    postings_a, postings_b = (
        postings.filter(is_short).selectExpr("value", f"doc_id AS {side}")
        for side in "ab"
    )
    short_list_pairs = (
        postings_a.join(postings_b, "value").filter("a < b").select("a", "b")
    )
    long_lists = postings.filter(~is_short)
    if long_lists.isEmpty():
        return connected_components(
            _verify_candidate_pairs(short_list_pairs, shingle_sets, config)
        )

    long_list_sets = shingle_sets.filter("crowded")
    followers = _assign_leaders(long_lists, long_list_sets)
    components = connected_components(
        _verify_candidate_pairs(
            short_list_pairs.union(followers.filter("doc_id != leader")),
            shingle_sets,
            config,
        )
    )
    cross_group_pairs = _cross_group_candidates(
        written(
            long_list_sets.join(_with_follower_groups(followers, components), "doc_id")
        ),
        config,
    )
    new_edges = _verify_candidate_pairs(cross_group_pairs, long_list_sets, config)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``), returning ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms a single
    shingle; a null or blank text has none and matches nothing. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true for the document with that id. Shingles are compared by their 64-bit hashes.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are not read.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    sketches = written(sketch(texts, config.shingle_words, config.sketch_size))
    non_empty = sketches.filter("n_shingles > 0")
    representatives = non_empty.groupBy("digest").agg(F.min("doc_id").alias("node"))
    exact_duplicates = written(
        skew_join(non_empty.select("doc_id", "digest"), representatives, ["digest"])
        .filter("doc_id != node")
        .drop("digest")
    )

    components = _find_duplicate_components(
        anti_join(non_empty, exact_duplicates.select("doc_id")), texts, config
    )

    doc_nodes = sketches.select("doc_id", "n_shingles").join(
        exact_duplicates, "doc_id", "left"
    )
    doc_components = skew_join(
        doc_nodes.withColumn("node", F.coalesce("node", "doc_id")),
        components,
        ["node"],
        "left",
    )
    component_id = F.coalesce("component", "node")
    return doc_components.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    return anti_join(
        deduplicate_by_id(docs),
        near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id"),
    )
