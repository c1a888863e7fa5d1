"""Run selective extractors against the annotation store, using a data-skipping index to prune files that cannot match.

Data files are immutable, so index entries never go stale. A file that is not indexed yet, because a job stopped
between writing and indexing it, is never pruned. A search therefore always returns the same rows as a full scan.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmill.annotation.annotator import Annotator
from factmill.annotation.store import DAY_COLUMN, AnnotationStore
from factmill.operators.base import AnnotationExtractor, Extractor, validate_regexes
from factmill.operators.patterns import TokenTest
from factmill.sources.outputs import Table

_TAG_FIELDS = ("lemma", "pos", "ner")
_POST = [DAY_COLUMN, "post_id"]
_VERSION = ["revised_at", "revision_id"]
_INDEX_SCHEMA = f"""file string, lemma string, pos string, ner string,
    {DAY_COLUMN} date, post_id long, revised_at timestamp, revision_id long, part string"""
# A file is identified by its commit directory, its day partition directory and its file name.
_PATH_SUFFIX_PARTS = 3


@dataclass(frozen=True)
class SearchResult:
    """An extractor's ``matches``, with the number of files to scan and the total number of files in the store."""

    matches: DataFrame
    files_read: int
    files_stored: int


@dataclass(frozen=True)
class FilePruningState:
    """The ``files`` indexed as of index commit ``version`` and, per predicate, those ``lacking`` a matching token."""

    version: int
    files: set[str]
    lacking: dict[TokenTest, set[str]]


def _input_file_names(rows: DataFrame | None) -> set[str]:
    return (
        set()
        if rows is None
        else {
            "/".join(path.split("/")[-_PATH_SUFFIX_PARTS:])
            for path in rows.inputFiles()
        }
    )


def _input_file_column() -> Column:
    return F.substring_index(F.input_file_name(), "/", -_PATH_SUFFIX_PARTS).alias(
        "file"
    )


class SearchableStore(AnnotationStore):
    """An annotation store with a data-skipping index (``record``) that is updated after every write.

    The index holds the distinct combinations of lemma, POS tag and entity tag in each file. For change files it also
    holds the post versions, because these supersede older rows even when the file itself is pruned.
    """

    def __init__(self, spark: SparkSession, path: str, annotator: Annotator):
        super().__init__(spark, path, annotator)
        self.record = Table(
            spark,
            f"{path}/record",
            StructType.fromDDL(_INDEX_SCHEMA),
            partition_by="part",
        )

    def build(self, posts: DataFrame) -> None:
        super().build(posts)
        self.update_record()

    def merge(self, revisions_df: DataFrame) -> None:
        super().merge(revisions_df)
        self.update_record()

    def compact(self, changed_share: float = 0.25) -> None:
        super().compact(changed_share)
        self.update_record()

    def update_record(self) -> None:
        """Index all unindexed files in a single commit. This also backfills the index of a store built without one."""
        base_files, change_files = map(_input_file_names, self.posts.read_layers())
        indexed_files = {
            name
            for (name,) in self.record.read_partition("files").select("file").collect()
        }
        if new_files := (base_files | change_files) - indexed_files:
            # The outer explodes emit a row of nulls for a post without tokens, so every file gets indexed.
            sentences_df = self.posts.read_files(sorted(new_files)).select(
                _input_file_column(), F.explode_outer("sentences.tokens")
            )
            tags_df = sentences_df.select("file", F.inline_outer("col")).select(
                "file", *_TAG_FIELDS, F.lit("tags").alias("part")
            )
            changes_df = self.posts.read_files(sorted(new_files & change_files))
            versions_df = changes_df.select(
                _input_file_column(), *_POST, *_VERSION, F.lit("versions").alias("part")
            )
            # File names also get their own partition, so the next update does not have to scan the tags.
            file_names_df = self.record.spark.createDataFrame(
                pa.table({"file": sorted(new_files)})
            ).coalesce(1)
            index_df = tags_df.distinct().unionByName(
                versions_df, allowMissingColumns=True
            )
            index_df = index_df.unionByName(
                file_names_df.withColumn("part", F.lit("files")),
                allowMissingColumns=True,
            )
            self.record.append(
                index_df.to(StructType.fromDDL(_INDEX_SCHEMA)).sortWithinPartitions(
                    "part", *_TAG_FIELDS
                )
            )

    def screen(
        self,
        extractors: Iterable[Extractor],
        previous_state: FilePruningState | None = None,
    ) -> FilePruningState:
        """Find the files that each extractor can skip, in a single pass over the index.

        Given a ``previous_state`` for the same store and extractors, only index entries added since then are read.
        """
        predicates = list(
            dict.fromkeys(
                predicate
                for extractor in extractors
                for predicate in _tag_predicates(extractor)
            )
        )
        validate_regexes(
            self.record.spark,
            [regex for predicate in predicates for regex in predicate.regexes],
        )
        if previous_state is None or any(
            predicate not in previous_state.lacking for predicate in predicates
        ):
            previous_state = FilePruningState(
                -1, set(), {predicate: set() for predicate in predicates}
            )
        return self._files_lacking(predicates, previous_state)

    def search(
        self, extractor: Extractor, pruning_state: FilePruningState | None = None
    ) -> SearchResult:
        """Apply an extractor to the stored texts and annotations of all days, without re-annotating.

        Sharing a ``pruning_state`` between searches reduces index reads and does not affect the results.
        """
        layers = self.posts.read_layers()
        extractor.check(layers[0])
        base_files, change_files = map(_input_file_names, layers)
        pruning_state = self.screen([extractor], pruning_state)
        pruned_files = {
            name
            for predicate in _tag_predicates(extractor)
            for name in pruning_state.lacking[predicate]
        }
        candidates_df = self.posts.read_files(
            sorted((base_files | change_files) - pruned_files)
        )
        # Drop superseded versions after matching, so only the matches are shuffled rather than all annotations.
        matches_df = extractor(candidates_df.filter(~F.col("deleted")).drop("deleted"))
        if change_files:
            matches_df = _filter_latest_versions(
                matches_df, self._versions(change_files, pruning_state.files)
            )
        return SearchResult(
            matches_df,
            len((base_files | change_files) - pruned_files),
            len(base_files | change_files),
        )

    def _files_lacking(
        self, predicates: list[TokenTest], previous_state: FilePruningState
    ) -> FilePruningState:
        """Extend a pruning state with newly indexed files, listing each under the predicates it has no match for."""
        if not predicates or (version := self.record.version) == previous_state.version:
            return previous_state
        tags_df = (
            self.record.read(previous_state.version + 1, version)
            .filter("part = 'tags'")
            .alias("tags")
        )
        match_counts = F.array(
            *(F.count_if(F.expr(predicate.on("tags"))) for predicate in predicates)
        )
        counts_by_file = dict(tags_df.groupBy("file").agg(match_counts).collect())
        prunable_files = {
            predicate: previous_state.lacking[predicate]
            | {name for name in counts_by_file if counts_by_file[name][i] == 0}
            for i, predicate in enumerate(predicates)
        }
        return FilePruningState(
            version, previous_state.files | counts_by_file.keys(), prunable_files
        )

    def _versions(self, change_files: set[str], indexed_files: set[str]) -> DataFrame:
        """Return the post versions in ``change_files``. Searches within the same query share this subplan."""
        indexed_df = self.record.read_partition("versions").filter(
            F.col("file").isin(sorted(change_files & indexed_files))
        )
        versions_df = indexed_df.select(*_POST, *_VERSION)
        if unindexed_files := change_files - indexed_files:
            versions_df = versions_df.union(
                self.posts.read_files(sorted(unindexed_files)).select(*_POST, *_VERSION)
            )
        return versions_df


def _tag_predicates(extractor: Extractor) -> list[TokenTest]:
    """Return an extractor's required predicates on tags. Words are not indexed, so they cannot be used for pruning."""
    predicates = (
        extractor.required if isinstance(extractor, AnnotationExtractor) else ()
    )
    tag_predicates = (
        TokenTest(
            also=tuple(
                cond for cond in predicate.conditions if cond.attribute in _TAG_FIELDS
            )
        )
        for predicate in predicates
    )
    return [predicate for predicate in tag_predicates if predicate.conditions]


def _filter_latest_versions(rows: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Keep the rows whose post has no later version. Relies on merges only writing versions newer than the stored one."""
    latest_df = versions_df.groupBy(*_POST).agg(
        F.max(F.struct(*_VERSION)).alias("_latest")
    )
    is_current = F.col("_latest").isNull() | (F.col("_latest") == F.struct(*_VERSION))
    return rows.join(latest_df, _POST, "left").filter(is_current).select(rows.columns)
