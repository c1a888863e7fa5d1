"""Apply a change log of additions and removals to a dictionary.

An addition appends its entry to the list for its entity type. A removal deletes the first matching entry, or is a no-op
if there is none. Replaying the log looks sequential, but per term it is a running count clamped at zero: a removal is a
no-op exactly when the unclamped running sum reaches a new minimum. Running sums and minima can be computed block by
block, so even a heavily skewed term is spread across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmill.dictionaries.terms import (
    TERM_KEY,
    is_valid_entry,
    distinct_terms,
    valid_entries,
)
from factmill.plans.ordering import (
    BLOCK_COLUMN,
    preceding_blocks_window,
    in_blocks,
    with_position,
    within_block_window,
)
from factmill.plans.sizing import broadcast_if_small
from factmill.plans.skew import skew_join
from factmill.plans.workspace import checkpoint
from factmill.sources.outputs import Table

# Existing entries have a null timestamp, so they sort before every edit.
_EVENT_ORDER = ["edited_at", "sequence"]
_EDIT_KINDS = ("add", "remove")
_LISTING_COLUMNS = ["entity", "entry_pos", "entry", "entry_id", "edit_id"]


def _build_events(dictionary: DataFrame, edits: DataFrame) -> DataFrame:
    order_col = "entry_pos" if "entry_pos" in dictionary.columns else "entry_id"
    initial_events = valid_entries(dictionary).withColumns(
        {"sequence": F.col(order_col), "delta": F.lit(1)}
    )
    edit_events = valid_entries(
        edits.filter(F.col("kind").isin(*_EDIT_KINDS))
    ).withColumns(
        {
            "sequence": F.col("edit_id"),
            "delta": F.when(F.col("kind") == "add", 1).otherwise(-1),
        }
    )
    aligned_edit_events = edit_events.withColumn("entry_id", F.lit(None).cast("long"))
    return initial_events.drop("entry_pos").unionByName(
        aligned_edit_events, allowMissingColumns=True
    )


def _replay_events(events: DataFrame) -> DataFrame:
    """Add ``listed`` (term count after the event), ``missed`` (no-op removal) and ``survives`` (retained addition)."""
    running_window = within_block_window(TERM_KEY, _EVENT_ORDER)
    preceding_window = preceding_blocks_window(TERM_KEY)
    term_window = Window.partitionBy(*TERM_KEY)
    zero = F.lit(0)
    running_totals = (
        in_blocks(events, TERM_KEY, _EVENT_ORDER)
        .withColumns(
            {
                "sum": F.sum("delta").over(running_window),
                "adds": F.count_if(F.col("delta") > 0).over(running_window),
            }
        )
        .withColumn("low", F.min(F.col("sum") - F.col("delta")).over(running_window))
    )
    block_offsets = (
        running_totals.groupBy(*TERM_KEY, BLOCK_COLUMN)
        .agg(
            F.sum("delta").alias("net"),
            F.max("adds").alias("added"),
            F.min("sum").alias("dip"),
        )
        .withColumn("sum_before", F.coalesce(F.sum("net").over(preceding_window), zero))
        .withColumn("dip", F.least(F.col("sum_before") + F.col("dip"), zero))
        .select(
            *TERM_KEY,
            BLOCK_COLUMN,
            "sum_before",
            F.coalesce(F.sum("added").over(preceding_window), zero).alias(
                "adds_before"
            ),
            F.min("dip").over(preceding_window).alias("low_before"),
            (
                F.sum(F.col("added") - F.col("net")).over(term_window)
                + F.min("dip").over(term_window)
            ).alias("removed"),
        )
    )
    running_min = F.least(zero, F.col("low_before"), F.col("sum_before") + F.col("low"))
    term_count = F.col("sum_before") + F.col("sum") - running_min
    return running_totals.join(block_offsets, [*TERM_KEY, BLOCK_COLUMN]).select(
        *events.columns,
        F.greatest(term_count, zero).alias("listed"),
        (term_count < 0).alias("missed"),
        # Removals are FIFO, so an addition is retained if its rank exceeds the number of successful removals.
        (
            (F.col("delta") > 0)
            & (F.col("adds_before") + F.col("adds") > F.col("removed"))
        ).alias("survives"),
    )


def apply_edits(dictionary: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply edits in order of ``edited_at`` and ``edit_id`` to a dictionary ordered by ``entry_pos`` or ``entry_id``.

    Returns the updated entries, numbered per entity type and carrying the id of their source row or edit, and the
    edits with their ``outcome``: 'applied', 'removed_nothing' or 'ignored'.
    """
    replayed = checkpoint(_replay_events(_build_events(dictionary, edits)))
    entries = with_position(
        replayed.filter("survives"), ["entity"], _EVENT_ORDER, "entry_pos"
    ).select(*_LISTING_COLUMNS)
    outcome = F.when(F.col("missed"), "removed_nothing").otherwise("applied")
    valid_edits = replayed.filter(F.col("edited_at").isNotNull()).select(
        *edits.columns, outcome.alias("outcome")
    )
    ignored_edits = edits.filter(
        ~(is_valid_entry() & F.col("kind").isin(*_EDIT_KINDS)).eqNullSafe(True)
    )
    return entries, valid_edits.unionByName(
        ignored_edits.withColumn("outcome", F.lit("ignored"))
    )


def terms_after_edits(dictionary: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the terms that remain after all edits are applied. Only terms with a removal need to be replayed."""
    events = _build_events(dictionary, edits)
    removal_terms = distinct_terms(edits.filter(F.col("kind") == "remove"))
    retained = _replay_events(
        skew_join(events, removal_terms, TERM_KEY, "left_semi")
    ).filter("survives")
    return (
        skew_join(events.select(*TERM_KEY), removal_terms, TERM_KEY, "left_anti")
        .union(retained.select(*TERM_KEY))
        .distinct()
    )


def terms_ever_listed(dictionary: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the terms that are in the initial dictionary or added by any edit."""
    return (
        _build_events(dictionary, edits)
        .filter(F.col("delta") > 0)
        .select(*TERM_KEY)
        .distinct()
    )


def filter_active_terms(
    rows: DataFrame, timestamp_col: str, dictionary: DataFrame, edits: DataFrame
) -> DataFrame:
    """Keep the rows whose term is in the dictionary as of ``timestamp_col``, including edits at that exact time.

    A dictionary term with no edits is always active. Only edited terms that occur in ``rows`` are replayed. Note that
    ``rows`` is scanned several times.
    """
    edited_terms = distinct_terms(edits.filter(F.col("kind").isin(*_EDIT_KINDS)))
    row_terms = checkpoint(rows.select(*TERM_KEY).distinct())
    static_terms = row_terms.join(
        distinct_terms(dictionary), TERM_KEY, "left_semi"
    ).join(edited_terms, TERM_KEY, "left_anti")
    replay_terms = broadcast_if_small(
        checkpoint(row_terms.join(edited_terms, TERM_KEY, "left_semi"))
    )
    always_active_rows = skew_join(
        rows.filter(F.col(timestamp_col).isNotNull()),
        static_terms,
        TERM_KEY,
        "left_semi",
    )
    rows, events = (
        skew_join(df, replay_terms, TERM_KEY, "left_semi")
        for df in (rows, _build_events(dictionary, edits))
    )
    return always_active_rows.union(_filter_listed_at(rows, timestamp_col, events))


def _filter_listed_at(
    rows: DataFrame, timestamp_col: str, events: DataFrame
) -> DataFrame:
    """Keep the rows whose term has a positive count as of ``timestamp_col``.

    Each distinct (term, timestamp) pair is added to the replay as a zero-delta probe event that reads the running
    count. This turns the as-of join into a sort instead of comparing every row with every edit of its term.
    """
    after_simultaneous_edits = F.lit(2**63 - 1)
    probe_events = (
        rows.select(*TERM_KEY, F.col(timestamp_col).alias("edited_at"))
        .distinct()
        .withColumns({"sequence": after_simultaneous_edits, "delta": F.lit(0)})
    )
    replayed = _replay_events(
        events.select(*probe_events.columns).unionByName(probe_events)
    )
    active_terms = replayed.filter("delta = 0 AND listed > 0").select(
        *TERM_KEY, F.col("edited_at").alias(timestamp_col)
    )
    return skew_join(rows, active_terms, [*TERM_KEY, timestamp_col])


class DictionaryStore:
    """A persisted dictionary and its edit log, updated atomically in a single commit."""

    def __init__(self, initial: DataFrame, path: str):
        self._initial = initial
        self._table = Table(initial.sparkSession, path, partition_by="part")

    def entries(self) -> DataFrame:
        """Return the current entries. Only available after the first :meth:`apply`."""
        return (
            self._table.read(first=self._table.version)
            .filter(F.col("part") == "entries")
            .select(*_LISTING_COLUMNS)
        )

    def edit_log(self) -> DataFrame:
        """Return every edit processed so far, with its ``outcome``."""
        return (
            self._table.read()
            .filter(F.col("part") != "entries")
            .drop("part", "entry_pos", "entry_id")
        )

    def set_aside(self) -> DataFrame:
        """Return the edits that were ignored or removed nothing."""
        return self._table.read_partition("set_aside").drop("entry_pos", "entry_id")

    def apply(self, edits: DataFrame) -> None:
        """Apply new edits on top of the current state, skipping any whose ``edit_id`` is already in the log."""
        current_entries = self._initial
        if self._table.commits():
            current_entries = self.entries()
            edits = edits.join(self.edit_log(), "edit_id", "left_anti")
            if edits.isEmpty():
                return
        entries, outcomes = apply_edits(current_entries, edits)
        log = outcomes.withColumn(
            "part",
            F.when(F.col("outcome") == "applied", "applied").otherwise("set_aside"),
        )
        self._table.append(
            entries.withColumn("part", F.lit("entries")).unionByName(
                log, allowMissingColumns=True
            )
        )
