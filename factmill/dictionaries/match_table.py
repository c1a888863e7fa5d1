"""A persisted table of post-to-term matches, updated incrementally as the dictionary changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmill.dictionaries.matching import EntryMatcher
from factmill.dictionaries.terms import TERM_KEY
from factmill.plans.skew import skew_join
from factmill.plans.workspace import checkpoint
from factmill.sources.outputs import KeyedTable

_MATCH_KEY = ["post_id", *TERM_KEY]
_SCHEMA = (
    StructType().add("post_id", "long").add("entity", "string").add("entry", "string")
)


class MatchTable:
    """A table with one row for each post and each term that its text mentions.

    A row with a null ``post_id`` marks its term as already searched. Marker rows and matches are written in the same
    commit, so the markers always reflect which terms the table covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _MATCH_KEY, _SCHEMA)

    @property
    def version(self) -> int:
        """The latest table version, or -1 before the first commit."""
        return self._table.version

    def read(self, version: int | None = None) -> DataFrame:
        """Return the matches as of ``version``, which defaults to the latest."""
        return self._table.read(last=version).filter(F.col("post_id").isNotNull())

    def refresh(self, posts: DataFrame, terms: DataFrame) -> None:
        """Search the posts for newly added terms and delete the matches of removed terms."""
        existing = self._table.read()
        searched_terms = existing.filter(F.col("post_id").isNull()).select(
            *TERM_KEY, F.lit(-1).alias("change")
        )
        changes = checkpoint(
            terms.select(*TERM_KEY, F.lit(1).alias("change"))
            .unionByName(searched_terms)
            .groupBy(*TERM_KEY)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        if changes.isEmpty():
            return
        added_terms, removed_terms = (
            changes.filter(condition).select(*TERM_KEY)
            for condition in ("change > 0", "change < 0")
        )
        new_matches = (
            EntryMatcher(added_terms)
            .match(posts.select("post_id", "text"))
            .select(*_MATCH_KEY)
            .distinct()
        )
        inserts = new_matches.unionByName(added_terms, allowMissingColumns=True)
        self._table.upsert(
            inserts, deletes=skew_join(existing, removed_terms, TERM_KEY)
        )

    def changes_since(self, version: int) -> DataFrame:
        """Diff ``version`` against the latest, giving each match an ``outcome``: 'kept', 'inserted' or 'deleted'."""
        previous = self.read(version).withColumn("side", F.lit(-1))
        current = self.read().withColumn("side", F.lit(1))
        outcome = (
            F.when(F.sum("side") > 0, "inserted")
            .when(F.sum("side") < 0, "deleted")
            .otherwise("kept")
        )
        return (
            previous.unionByName(current)
            .groupBy(*_MATCH_KEY)
            .agg(outcome.alias("outcome"))
        )
