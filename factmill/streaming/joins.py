"""Joins between the post stream and other changing data: the article stream and an editable dictionary."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmill.dictionaries.edits import terms_ever_listed, filter_active_terms
from factmill.dictionaries.matching import EntryMatcher
from factmill.dictionaries.terms import TERM_KEY, distinct_terms
from factmill.functions.times import HOUR, SECOND, floor_div
from factmill.plans.skew import skew_join, salted_join
from factmill.plans.workspace import checkpoint, written
from factmill.sources import files
from factmill.sources.outputs import Table
from factmill.streaming.job import StreamJob, start_job

# Time slots per maximum delay. Posts and articles are joined by slot, so few candidate pairs fail the range filter.
_SLOTS_PER_DELAY = 4


def _links(articles: DataFrame, posts: DataFrame, max_delay: int) -> DataFrame:
    """Join article and post mentions on ``person`` and ``post_is_new``, keeping posts up to ``max_delay`` later."""
    event_time = F.col("at")
    slot_width = max(max_delay // _SLOTS_PER_DELAY, 1)
    candidate_slots = F.explode(
        F.sequence(
            floor_div(event_time, slot_width),
            floor_div(event_time + max_delay, slot_width),
        )
    )
    pairs = salted_join(
        posts.select(
            "person",
            "post_is_new",
            floor_div(event_time, slot_width).alias("slot"),
            F.col("id").alias("post_id"),
            "at",
        ),
        articles.select(
            "person",
            "post_is_new",
            candidate_slots.alias("slot"),
            "id",
            event_time.alias("published"),
        ),
        ["person", "post_is_new", "slot"],
    )
    delay = event_time - F.col("published")
    return pairs.filter(delay.between(0, max_delay)).select(
        F.col("id").alias("article_id"),
        "post_id",
        "person",
        floor_div(delay, SECOND).alias("delay_seconds"),
    )


class MentionHistory:
    """Stores the mentions of all processed batches, partitioned into periods of ``period_micros`` microseconds.

    A replayed batch is appended again. This is safe because mentions are deduplicated on read.
    """

    def __init__(self, path: str, period_micros: int):
        self._path = path
        self._period = floor_div(F.col("at"), max(period_micros, 1)).alias("period")

    def append(self, mentions: DataFrame, batch_id: int) -> None:
        """Append the mentions of one batch."""
        batch_df = mentions.select(
            "*", F.lit(batch_id).cast("long").alias("batch"), self._period
        )
        batch_df.hint("rebalance", "period").write.parquet(
            self._path, "append", "period"
        )

    def near(self, mentions: DataFrame, before: int) -> DataFrame:
        """Return earlier batches' mentions of the persons in ``mentions``, from the same or an adjacent period."""
        spark = mentions.sparkSession
        nearby_periods = F.explode(F.sequence(self._period - 1, self._period + 1))
        lookup_keys = mentions.select(
            "person", nearby_periods.alias("period")
        ).distinct()
        partition_paths = (
            f"{self._path}/period={period}"
            for (period,) in lookup_keys.select("period").distinct().collect()
        )
        if not (
            existing_paths := [
                path for path in partition_paths if files.exists(spark, path)
            ]
        ):
            return mentions.limit(0)
        schema = (
            StructType([*mentions.schema]).add("batch", "long").add("period", "long")
        )
        history_df = (
            spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*existing_paths)
            .filter(f"batch < {before}")
        )
        return (
            skew_join(history_df, lookup_keys, ["person", "period"])
            .select(*mentions.columns)
            .distinct()
        )


def start_article_links(
    articles: DataFrame,
    posts: DataFrame,
    dictionary: DataFrame,
    output_folder: str,
    max_delay: int = 72 * HOUR,
    interval: str | None = None,
) -> StreamJob:
    """Append to ``links`` each article and post that mention the same listed person, the post up to ``max_delay`` later.

    Either side may arrive first and arbitrarily late, so mentions are retained indefinitely. They are stored in a table
    rather than in stream-stream join state, where a hot key's rows could not be split across tasks. Each batch is
    joined with itself and with the history of the persons it mentions, reading only the same and adjacent periods.
    """
    spark = posts.sparkSession
    article_texts = articles.selectExpr(
        "TRUE AS is_article",
        "article_id AS id",
        "unix_micros(published_at) AS at",
        "text",
    )
    texts = article_texts.union(
        posts.selectExpr("FALSE", "post_id", "unix_micros(posted_at)", "text")
    )
    person_matcher = EntryMatcher(
        distinct_terms(dictionary, ["PERSON"]).select(F.col("entry").alias("person")),
        "person",
    )
    mention_stream = person_matcher.match(texts.dropna()).select(
        "is_article", "id", "at", "person"
    )
    history = MentionHistory(f"{output_folder}/mentions", max_delay)
    link_schema = StructType.fromDDL(
        "article_id bigint, post_id bigint, person string, delay_seconds bigint"
    )
    links = Table(spark, f"{output_folder}/links", link_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_mentions = written(batch_df.distinct())
        old_mentions = history.near(new_mentions, before=batch_id)
        old_posts = old_mentions.filter("NOT is_article")
        new_posts = new_mentions.filter("NOT is_article").join(
            old_posts, ["id", "person"], "left_anti"
        )
        late_articles = skew_join(
            new_mentions.filter("is_article"),
            old_posts.select("person").distinct(),
            ["person"],
        )
        # Join new posts with all articles, and previously seen posts with new articles only.
        new_post_flag = {"post_is_new": F.lit(True)}
        old_post_flag = {"post_is_new": F.lit(False)}
        all_posts = new_posts.withColumns(new_post_flag).unionByName(
            old_posts.withColumns(old_post_flag)
        )
        articles_for_new_posts = (
            old_mentions.unionByName(new_mentions)
            .filter("is_article")
            .withColumns(new_post_flag)
        )
        all_articles = articles_for_new_posts.unionByName(
            late_articles.withColumns(old_post_flag)
        )
        links.append(_links(all_articles, all_posts, max_delay), batch_id)
        history.append(new_mentions, batch_id)

    return start_job(
        mention_stream, process_batch, {"links": links}, output_folder, interval
    )


class IncrementalMatcher:
    """Matches every term that an editable dictionary has ever contained.

    A base matcher is built from the terms known at the first call and then reused. Terms added later go into a small
    delta matcher. The base matcher is rebuilt only when the added terms exceed ``rebuild_share`` of the base terms.
    """

    def __init__(self, dictionary: DataFrame, rebuild_share: float = 0.25):
        self._dictionary = dictionary
        self._rebuild_share = rebuild_share
        self._settled = None
        self._edits_seen = None
        self.matchers = []

    def match(self, texts: DataFrame, edits: DataFrame) -> DataFrame:
        """Pair each row of ``texts`` with each term it contains. ``edits`` must be the full, current edit log."""
        if (edit_count := edits.count()) != self._edits_seen:
            self._take_up(edits)
            self._edits_seen = edit_count
        return reduce(
            DataFrame.unionByName, (matcher.match(texts) for matcher in self.matchers)
        )

    def _take_up(self, edits: DataFrame) -> None:
        if self._settled is not None:
            added_terms = written(
                distinct_terms(edits.filter("kind = 'add'")).join(
                    self._settled, TERM_KEY, "left_anti"
                )
            )
            if added_terms.count() <= self._rebuild_share * self._settled.count():
                self.matchers[1:] = (
                    [] if added_terms.isEmpty() else [EntryMatcher(added_terms)]
                )
                return
        self._settled = written(terms_ever_listed(self._dictionary, edits))
        self.matchers = [EntryMatcher(self._settled)]


def start_live_matching(
    posts: DataFrame,
    dictionary: DataFrame,
    read_edits: Callable[[SparkSession], DataFrame],
    output_folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Append to ``live_matches`` the dictionary entries in each post that were active when it was received.

    ``read_edits`` returns the append-only edit log and is called for every batch, so new edits take effect without a
    restart. An edit must be readable before any post received after it is processed.
    """
    schema = StructType.fromDDL(
        "post_id bigint, received_at timestamp, entity string, match string"
    )
    table = Table(posts.sparkSession, f"{output_folder}/live_matches", schema)
    matcher = IncrementalMatcher(dictionary)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        edits = read_edits(batch_df.sparkSession)
        mentions = checkpoint(
            matcher.match(batch_df, edits).select("post_id", "received_at", *TERM_KEY)
        )
        table.append(
            filter_active_terms(mentions, "received_at", dictionary, edits).toDF(
                *schema.names
            ),
            batch_id,
        )

    post_texts = posts.select("post_id", "received_at", "text")
    return start_job(
        post_texts, process_batch, {"live_matches": table}, output_folder, interval
    )
