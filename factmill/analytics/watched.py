"""Reports on watchlist mentions in posts: burst detection, author profiles and reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmill.dictionaries.matching import EntryMatcher
from factmill.dictionaries.terms import TERM_KEY, distinct_terms
from factmill.functions.times import utc_date

# With 2**14 registers, a sketch takes at most 16 KiB and has a standard error of 0.8%.
_SKETCH_PRECISION = 14


def detect_place_bursts(
    posts: DataFrame,
    watchlist: DataFrame,
    lookback_days: int = 7,
    factor: int = 3,
    min_posts: int = 5,
) -> DataFrame:
    """Return the days when a watchlist location's post count exceeds ``factor`` times its trailing daily average."""
    dated_posts = posts.dropna(subset="posted_at").select(
        "post_id", "text", utc_date("posted_at").alias("posted_day")
    )
    lookback_window = (
        Window.partitionBy("place")
        .orderBy(F.unix_date("posted_day"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        EntryMatcher(
            distinct_terms(watchlist, ["LOCATION"]).select(
                F.col("entry").alias("place")
            ),
            "place",
        )
        .match(dated_posts)
        .groupBy("place", "posted_day")
        .agg(F.count_distinct("post_id").alias("n_posts"))
        .withColumn(
            "n_before", F.coalesce(F.sum("n_posts").over(lookback_window), F.lit(0))
        )
        .filter(
            (F.col("n_posts") >= min_posts)
            & (lookback_days * F.col("n_posts") > factor * F.col("n_before"))
        )
    )


def build_author_profiles(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each author's counts of posts, matching posts and distinct watchlist terms, plus their top term by posts."""
    authored_posts = posts.dropna(subset="username").select(
        "username", "post_id", "text"
    )
    # Grouping sets produce the (author, term) and (author, post) rows in a single pass over the mentions.
    mention_counts = (
        EntryMatcher(distinct_terms(watchlist))
        .match(authored_posts)
        .select("username", "post_id", *TERM_KEY)
        .distinct()
        .groupingSets(
            [["username", *TERM_KEY], ["username", "post_id"]],
            "username",
            "post_id",
            *TERM_KEY
        )
        .agg(F.count("*").alias("n"))
    )
    mention_stats = mention_counts.groupBy("username").agg(
        F.count("post_id").alias("n_matching"),
        F.count("entry").alias("n_terms"),
        F.expr(
            "min(struct(-n AS rank, entity, entry, n)) FILTER (WHERE entry IS NOT NULL) AS top"
        ),
    )
    return (
        authored_posts.groupBy("username")
        .agg(F.count_distinct("post_id").alias("n_posts"))
        .join(mention_stats, "username", "left")
        .withColumns(
            {
                "top_entity": F.col("top.entity"),
                "top_entry": F.col("top.entry"),
                "top_posts": F.col("top.n"),
            }
        )
        .drop("top")
        .fillna(0)
    )


def daily_author_sketches(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the authors who mention each term per UTC day. Sketches can be merged across days."""
    # Hash the usernames first because the sketch ignores empty strings.
    dated_posts = posts.dropna(subset=["username", "posted_at"]).select(
        F.xxhash64("username").alias("author"),
        utc_date("posted_at").alias("posted_day"),
        "text",
    )
    return (
        EntryMatcher(distinct_terms(watchlist))
        .match(dated_posts)
        .groupBy(*TERM_KEY, "posted_day")
        .agg(F.hll_sketch_agg("author", _SKETCH_PRECISION).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct author count per term and ``period``, which is either a single day or 'all'."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.col("posted_day").cast("string"), F.lit("all")))
    )
    return periods.groupBy(*TERM_KEY, "period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users")
    )
