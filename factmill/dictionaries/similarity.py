"""Find near-duplicate entries by the Jaccard similarity of their character trigrams.

With trigrams sorted by ascending frequency, two similar sets must share a trigram in their prefixes (prefix filtering;
Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). The same holds for their second and third
shared trigram, so an oversized bucket is split on the next shared trigram instead of being capped. No pair is lost.

Each term is replicated to dozens of buckets, so it is shuffled only as an ID with a 64-bit sketch, in which each
trigram flips one bit. The Hamming distance between two sketches is at most the size of the sets' symmetric difference
(Sandes et al., "Bitmap filter", 2020). Trigrams are joined back only for the few pairs that pass this filter.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.dictionaries.terms import TERM_KEY, distinct_terms
from factmill.functions.arrays import each
from factmill.plans.sizing import broadcast_if_small, ensure_parallelism
from factmill.plans.skew import salted_pairs, skew_join
from factmill.plans.workspace import written

_MAX_SHARED_GRAMS = 3
_TILE_SIZE = 1024


def _trigram_sets(dictionary: DataFrame) -> DataFrame:
    """Return each term with an ``id``, a ``sketch`` and its ``grams`` sorted by ascending frequency.

    Each trigram is encoded as three 21-bit code points packed into a bigint.
    """
    packed_gram = " + ".join(
        f"shiftleft(bigint(ascii(substring(lowered, k + {n}, 1))), {21 * n})"
        for n in range(3)
    )
    all_grams = each("sequence(1, length(lowered) - 2)", f"k -> {packed_gram}")
    grams = (
        ensure_parallelism(distinct_terms(dictionary), *TERM_KEY)
        .withColumn("lowered", F.lower("entry"))
        .filter(F.length("lowered") >= 3)
        .selectExpr(*TERM_KEY, f"explode(array_distinct({all_grams})) AS gram")
    )
    gram_counts = broadcast_if_small(written(grams.groupBy("entity", "gram").count()))
    by_term = skew_join(grams, gram_counts, ["entity", "gram"]).groupBy(*TERM_KEY)
    gram_sets = by_term.agg(
        F.expr("sort_array(collect_list(struct(count, gram))).gram AS grams"),
        F.expr("bit_xor(shiftleft(1L, hash(gram) & 63)) AS sketch"),
    )
    return written(gram_sets.withColumn("id", F.monotonically_increasing_id()))


def _split_buckets_by_next_gram(members: DataFrame, n_shared: int) -> DataFrame:
    """Re-bucket rows with a non-null ``crowd`` by each trigram that could be their ``n_shared``-th shared trigram."""
    # A set too small to share that many trigrams can only match an identical set, which stays in the same bucket.
    should_split = f"crowd IS NOT NULL AND needed >= {n_shared}"
    positions = f"if({should_split}, sequence(position + 1, size - needed + {n_shared - 1}), array(position))"
    return members.withColumn("position", F.explode(F.expr(positions))).withColumns(
        {
            "bucket": F.expr(
                f"if({should_split}, xxhash64(bucket, grams[position]), bucket)"
            ),
            "best_overlap": F.expr(
                f"if(crowd IS NULL, best_overlap, size - position + {n_shared - 1})"
            ),
        }
    )


def _candidate_pairs(
    gram_sets: DataFrame, num: int, denom: int, crowded: int
) -> DataFrame:
    """Return the pairs ``a`` and ``b`` that share a bucket, for a similarity threshold of ``num / denom``."""
    members = gram_sets.selectExpr(
        "id",
        "sketch",
        "grams",
        "size(grams) AS size",
        "size(grams) AS best_overlap",
        f"int((size(grams) * {num} + {denom - 1}) DIV {denom}) AS needed",
        "xxhash64(entity) AS bucket",
        "-1 AS position",
        "0L AS crowd",
    )
    for n_shared in range(1, _MAX_SHARED_GRAMS + 1):
        bucketed = _split_buckets_by_next_gram(members, n_shared)
        bucket_sizes = (
            bucketed.filter("crowd IS NOT NULL")
            .groupBy("bucket")
            .agg(F.count("*").alias("crowd"))
        )
        hot_buckets = written(bucket_sizes.filter(F.col("crowd") > crowded))
        members = skew_join(
            bucketed.drop("crowd"), broadcast_if_small(hot_buckets), ["bucket"], "left"
        )
        if hot_buckets.isEmpty():
            break

    member = F.struct("id", "size", "best_overlap", "sketch")
    small_buckets = members.filter("crowd IS NULL").select("bucket", member.alias("a"))
    unsalted_pairs = small_buckets.join(
        small_buckets.toDF("bucket", "b"), "bucket"
    ).filter("a.id < b.id")
    return unsalted_pairs.union(
        salted_pairs(
            members.filter("crowd IS NOT NULL"), ["bucket"], "crowd", member, _TILE_SIZE
        )
    )


def find_similar_entries(
    dictionary: DataFrame, threshold: float = 0.7, crowded: int = 256
) -> DataFrame:
    """Find all same-type pairs ``entry_a`` < ``entry_b`` whose ``similarity`` is at least ``threshold``."""
    num, denom = Fraction(str(threshold)).as_integer_ratio()
    gram_sets = _trigram_sets(dictionary)
    total_size = F.col("a.size") + F.col("b.size")
    candidates = (
        _candidate_pairs(gram_sets, num, denom, crowded)
        .filter(
            F.expr("bit_count(a.sketch ^ b.sketch)") * (num + denom)
            <= total_size * (denom - num)
        )
        .filter(
            F.least("a.best_overlap", "b.best_overlap") * (num + denom)
            >= total_size * num
        )
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )
    for side in "ab":
        term_lookup = gram_sets.select(
            F.col("id").alias(f"id_{side}"), F.struct(*TERM_KEY, "grams").alias(side)
        )
        candidates = skew_join(candidates, term_lookup, [f"id_{side}"])
    total_size = F.size("a.grams") + F.size("b.grams")
    overlap = F.size(F.array_intersect("a.grams", "b.grams"))
    return (
        candidates.filter(F.col("a.entity") == F.col("b.entity"))
        .filter(overlap * (num + denom) >= total_size * num)
        .select(
            "a.entity",
            F.least("a.entry", "b.entry").alias("entry_a"),
            F.greatest("a.entry", "b.entry").alias("entry_b"),
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )
