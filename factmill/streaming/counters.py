"""Streaming mention counts, aggregated in Spark's state store and upserted into output tables.

No watermark is set, so duplicate and late posts are counted correctly however late they arrive. Every aggregate is
bounded in size and partially aggregated before the shuffle, so a hot term or author does not overload a task.

Each text is matched once and then dropped. Branching the stream would repeat the matching for every branch, so the
inputs of different metrics are emitted as separate rows of one stream and deduplicated in a single step. See
:func:`factmill.streaming.job.start_job` for ``interval`` and ``state_partitions``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmill.dictionaries.matching import EntryMatcher
from factmill.dictionaries.terms import TERM_KEY, distinct_terms
from factmill.functions.arrays import each, flat_map, sorted_distinct
from factmill.functions.mentions import names
from factmill.functions.quoting import struct
from factmill.functions.times import HOUR, MINUTE, slot
from factmill.plans.skew import deduplicate_stream
from factmill.streaming.job import StreamJob, start_append_job, start_upsert_job

SESSION_GAP = 30 * MINUTE


def _find_mentions(
    posts: DataFrame, watched_terms: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` of the posts that mention a term, with the matched terms in the array column ``found``."""
    return (
        EntryMatcher(watched_terms)
        .match_in_groups(posts.select(*columns, "text"))
        .drop("text")
    )


def _deduplicate_mentions(mentions: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop redelivered posts, returning one row per post, term and combination of ``extra_keys``."""
    deduplicated = deduplicate_stream(
        mentions.withColumn("terms", F.xxhash64("found")),
        ["post_id", "terms", *extra_keys],
    )
    return deduplicated.select("*", F.inline("found"))


def start_totals(
    posts: DataFrame,
    watchlist: DataFrame,
    output_folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamJob:
    """Maintain the ``totals`` table: delivery count, distinct post count and latest post time per term."""
    # Emit each delivery twice: with a null ticket to count distinct posts, and with a unique one to count deliveries.
    mentions = _find_mentions(
        posts, distinct_terms(watchlist), "post_id", "posted_at"
    ).withColumn("ticket", F.uuid())
    totals = (
        _deduplicate_mentions(
            mentions.withColumn("ticket", F.explode(F.array("ticket", F.lit(None)))),
            "ticket",
        )
        .groupBy(*TERM_KEY)
        .agg(
            F.count("ticket").alias("n_deliveries"),
            F.count_if(F.col("ticket").isNull()).alias("n_posts"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    return start_upsert_job(
        totals, output_folder, "totals", TERM_KEY, interval, state_partitions
    )


def start_hourly_counts(
    posts: DataFrame,
    watchlist: DataFrame,
    output_folder: str,
    tolerance: int = HOUR,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamJob:
    """Maintain the ``hourly_counts`` table: distinct post count per term and UTC hour.

    Only posts whose event time is within ``tolerance`` of their receipt time are counted. The rest are appended to
    ``set_aside`` with a ``reason`` of 'late', 'early' or 'undated'.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("posted_at")
    reason = (
        F.when(delay.isNull(), "undated")
        .when(delay > tolerance, "late")
        .when(delay < -tolerance, "early")
    )
    on_time = posts.filter(reason.isNull()).withColumn(
        "hour_start", F.timestamp_micros(slot("posted_at", HOUR) * HOUR)
    )
    keys = ["hour_start", *TERM_KEY]
    mentions = _find_mentions(
        on_time, distinct_terms(watchlist), "post_id", "hour_start"
    )
    counts = (
        _deduplicate_mentions(mentions)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_posts"))
    )
    rejected_posts = posts.withColumn("reason", reason).filter(reason.isNotNull())
    counts_job = start_upsert_job(
        counts, output_folder, "hourly_counts", keys, interval, state_partitions
    )
    return counts_job | start_append_job(
        rejected_posts, output_folder, "set_aside", interval
    )


def start_place_alerts(
    posts: DataFrame,
    watchlist: DataFrame,
    output_folder: str,
    window_hours: int = 6,
    min_users: int = 3,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamJob:
    """Maintain the ``alerts`` table: hourly sliding windows where ``min_users`` or more mention a watched place."""
    dated_posts = posts.dropna(subset="posted_at").withColumn(
        "hour", slot("posted_at", HOUR)
    )
    mentions = _find_mentions(
        dated_posts,
        distinct_terms(watchlist, ["LOCATION"]).select("entry"),
        "post_id",
        "username",
        "hour",
    )
    # Streaming aggregations do not support distinct counts, so posts and authors are deduplicated before counting:
    # a post once across all its windows, an author once per window.
    first_window = f"hour - {window_hours - 1}"
    post_struct = struct(
        first=first_window, last="hour", post_id="post_id", username="NULL"
    )
    author_struct = struct(
        first="start", last="start", post_id="NULL", username="username"
    )
    inline_expr = f"inline(concat(array({post_struct}), {each(f'sequence({first_window}, hour)', f'start -> {author_struct}')}))"
    alerts = (
        deduplicate_stream(
            mentions.select("*", F.inline("found")).selectExpr("entry", inline_expr)
        )
        .withColumn("start", F.explode(F.sequence("first", "last")))
        .groupBy("entry", "start")
        .agg(F.count("username").alias("n_users"), F.count("post_id").alias("n_posts"))
        .filter(F.col("n_users") >= min_users)
        .select(
            F.col("entry").alias("place"),
            F.timestamp_micros(F.col("start") * HOUR).alias("window_start"),
            F.timestamp_micros((F.col("start") + window_hours) * HOUR).alias(
                "window_end"
            ),
            "n_users",
            "n_posts",
        )
    )
    return start_upsert_job(
        alerts,
        output_folder,
        "alerts",
        ["place", "window_start"],
        interval,
        state_partitions,
    )


def start_first_mentions(
    articles: DataFrame,
    output_folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamJob:
    """Maintain the ``register`` table: the earliest dated article and the dated article count per entity name."""
    entity_names = F.inline(
        F.expr(sorted_distinct(flat_map("sentences", f"s -> {names('s.tokens')}")))
    )
    first_mentions = (
        articles.dropna(subset="published_at")
        .select(
            F.struct("published_at", "article_id", "outlet").alias("article"),
            entity_names,
        )
        .groupBy("entity", "name")
        .agg(F.min("article").alias("first"), F.count("*").alias("n_articles"))
        .select(
            "entity",
            "name",
            "first.article_id",
            "first.outlet",
            "first.published_at",
            "n_articles",
        )
    )
    return start_upsert_job(
        first_mentions,
        output_folder,
        "register",
        ["entity", "name"],
        interval,
        state_partitions,
    )


def start_activity(
    posts: DataFrame,
    watchlist: DataFrame,
    output_folder: str,
    gap: int = SESSION_GAP,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamJob:
    """Maintain the ``activity`` table, from which :func:`sessionize_activity` derives each author's sessions.

    Posts about watched terms are aggregated by author and time slot of length ``gap``. Posts in the same slot always
    share a session, so even the busiest author has one row per slot, and a late post only updates its own slot's row.
    """
    dated_posts = posts.dropna(subset=["username", "posted_at"]).withColumn(
        "slot", slot("posted_at", gap)
    )
    mentions = _find_mentions(
        dated_posts,
        distinct_terms(watchlist),
        "username",
        "slot",
        "post_id",
        "posted_at",
    )
    post_struct = struct(post_id="post_id", posted_at="posted_at", term="NULL")
    term_struct = struct(
        post_id="NULL", posted_at="NULL", term="concat_ws(':', one.entity, one.entry)"
    )
    inline_expr = f"inline(concat(array({post_struct}), {each('found', f'one -> {term_struct}')}))"
    activity = (
        deduplicate_stream(mentions.selectExpr("username", "slot", inline_expr))
        .groupBy("username", "slot")
        .agg(
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
            F.count("post_id").alias("n_posts"),
            F.collect_set("term").alias("terms"),
        )
    )
    return start_upsert_job(
        activity,
        output_folder,
        "activity",
        ["username", "slot"],
        interval,
        state_partitions,
    )


def sessionize_activity(activity: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge each author's time slots into sessions, starting a new one after inactivity longer than ``gap``."""
    user_window = Window.partitionBy("username").orderBy("slot")
    idle_micros = F.unix_micros("first_posted_at") - F.unix_micros(
        F.lag("last_posted_at").over(user_window)
    )
    return (
        activity.withColumn("after_pause", idle_micros > gap)
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .select("*", F.posexplode("terms").alias("k", "term"))
        .groupBy("username", "session")
        .agg(
            F.min("first_posted_at").alias("first_posted_at"),
            F.max("last_posted_at").alias("last_posted_at"),
            F.expr("sum(if(k = 0, n_posts, 0)) AS n_posts"),
            F.count_distinct("term").alias("n_terms"),
        )
        .drop("session")
    )
