"""Mix sources to target weights using Pareto order sampling.

Every document gets one guaranteed copy for each whole multiple of its source's size that fits in the source's target.
The remainder is sampled without replacement (Rosén, "On sampling with probability proportional to size", 1997):
documents are ranked by their random odds divided by their inclusion odds, and the sample is a prefix of that ranking.
The sample size is fixed in words, so a source misses its target by at most half a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.llm.tables import deduplicate_by_id, prepare_join_side
from factmill.plans.ordering import with_position, with_prefix_sums
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written


def word_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count of ``text`` split on ASCII whitespace (0 if null).

    Rows with a null id are dropped, rows are deduplicated by id, and other columns are not read.
    """
    size = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    return deduplicate_by_id(
        written(docs.select("doc_id", "source", size.alias("size")))
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source in ``docs`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "turn"
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.pmod("turn", len(weights)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _stratum() -> Column:
    # Wrap the source in a struct to get a null-safe join and grouping key.
    return F.struct("source").alias("stratum")


def source_targets(
    doc_sizes: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Allocate ``scale`` times the total word count by weight, returning ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources.
    A source without a positive weight gets a target of 0, and multiple weights for the same source are summed.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy(_stratum())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy(_stratum()).agg(F.sum("size").alias("source_size"))
    sources = written(
        source_sizes.join(weights, "stratum", "left").fillna({"weight": 0.0})
    )
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    # Water-filling: sources saturate in order of capacity per unit weight. Assuming all sources before a given one are
    # saturated yields a candidate words-per-weight rate for the rest, and the true rate is the maximum candidate.
    capacity = F.col("source_size") * max_copies
    weight = F.col("weight")
    prefix_sums = with_prefix_sums(
        sources.filter(weight > 0),
        [],
        [capacity / weight, "stratum"],
        full=capacity,
        gone=weight,
    )
    words_per_weight = prefix_sums.agg(
        F.max(
            F.try_divide(
                scale * total_words - F.col("full"), total_weight - F.col("gone")
            )
        )
    ).first()[0]
    return sources.select(
        "stratum.source",
        "source_size",
        F.least(capacity, weight * (words_per_weight or 0.0)).alias("target"),
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in a mix, given ``weights`` (``source``, ``weight``).

    ``doc_sizes`` has one row per ``doc_id`` with its ``source`` and ``size``, as returned by :func:`word_counts`.
    The result adds ``source_size`` and ``target`` from :func:`source_targets`. Within a source, the sampling
    probability is proportional to ``preference``, which defaults to the log of the size and mildly favors full texts
    over fragments. A document with no words or without a positive preference gets only its guaranteed copies.
    The result is deterministic for a given ``seed``, regardless of partitioning.
    """
    size = F.coalesce("size", F.lit(0))
    sampling_weight = F.greatest(
        F.log1p(size) if preference is None else preference, F.lit(0.0)
    )
    doc_sizes = doc_sizes.select(
        "doc_id", "source", size.alias("size"), sampling_weight.alias("liking")
    )
    # Sum as decimals so the result does not depend on row order.
    weighted_size = F.sum((F.col("liking") * F.col("size")).cast("decimal(38,9)")).cast(
        "double"
    )
    strata = written(
        source_targets(doc_sizes, weights, scale, max_copies)
        .select(_stratum(), "source_size", "target")
        .join(doc_sizes.groupBy(_stratum()).agg(weighted_size.alias("mass")), "stratum")
        .withColumn(
            "certain",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
    )

    inclusion_prob = F.least(
        F.coalesce(F.try_divide(F.col("rest") * F.col("liking"), "mass"), F.lit(0.0)),
        F.lit(1.0),
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    rank = F.try_divide(
        uniform_draw / (1 - uniform_draw) * (1 - inclusion_prob), inclusion_prob
    )
    ranked = skew_join(
        doc_sizes.select("*", _stratum()), prepare_join_side(strata), ["stratum"]
    ).withColumn("rank", rank)
    prefix_sums = with_prefix_sums(
        ranked, ["stratum"], [F.asc_nulls_last("rank"), "doc_id"], ahead=F.col("size")
    )
    is_sampled = F.expr("rank IS NOT NULL AND size > 0 AND ahead + size / 2 <= rest")
    copies = (F.col("certain") + is_sampled.cast("int")).cast("int")
    return prefix_sums.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times according to ``plan``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    copy_counts = prepare_join_side(
        written(plan.filter("copies > 0").select("doc_id", "copies"))
    )
    repeated = docs.join(copy_counts, docs["doc_id"] == copy_counts["doc_id"]).select(
        F.struct(docs["*"]).alias("row"),
        F.explode(F.sequence(F.lit(1), copy_counts["copies"])),
    )
    return repeated.select("row.*")
