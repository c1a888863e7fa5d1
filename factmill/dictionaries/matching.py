"""Substring join: match each text to the dictionary rows whose entry it contains.

A naive cross join costs O(texts * entries). Both strategies here scan each text once, return the same rows, are
stateless and support streaming DataFrames.
"""

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from factmill.dictionaries.prefixes import PrefixFilter
from factmill.functions.quoting import Sql, identifier, struct
from factmill.plans.sizing import SizeLimit
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

AUTOMATON_LIMIT = SizeLimit(rows=250_000, bytes=12 * 2**20)

_MAX_COPIES_IN_BATCH = 64


class EntryMatcher:
    """Matches texts against the non-empty strings in column ``entry`` of ``entries``, exactly and case-sensitively."""

    def __init__(
        self,
        entries: DataFrame,
        entry: str = "entry",
        limit: SizeLimit = AUTOMATON_LIMIT,
    ):
        arrow_table = limit.fetch(entries)
        self._columns = entries.columns
        self._method = (
            _PrefixJoinMatcher(entries, entry)
            if arrow_table is None
            else _AutomatonMatcher(entries, entry, arrow_table)
        )

    def match(
        self, df: DataFrame, text: str = "text", offset: str = "begin_char"
    ) -> DataFrame:
        """Return one row for each row of ``df`` and each dictionary row whose entry occurs in its text.

        The result has the columns of both inputs plus ``offset``, the start of the first occurrence in code points.
        """
        matches = self._method.match(df, identifier(text))
        return matches.select(
            *map(identifier, df.columns + self._columns), F.col("_offset").alias(offset)
        )

    def match_in_groups(
        self,
        df: DataFrame,
        text: str = "text",
        output: str = "found",
        outer: bool = False,
    ) -> DataFrame:
        """Like :meth:`match`, but group matches into non-empty ``output`` arrays as far as possible without a shuffle.

        A text may produce several arrays of dictionary rows, but identical texts produce identical arrays. With
        ``outer``, every row of ``df`` gets exactly one, possibly empty; this is unsupported when :attr:`joins` is true.
        """
        if outer and self.joins:
            raise ValueError(
                "A dictionary that is matched by a join cannot keep the texts without a match."
            )
        grouped = self._method.groups(df, identifier(text))
        if not (outer or self.joins):
            grouped = grouped.filter("size(_found) > 0")
        entry_structs = F.transform(
            "_found",
            lambda x: F.struct(*(x[name].alias(name) for name in self._columns)),
        )
        return grouped.select(*map(identifier, df.columns), entry_structs.alias(output))

    @property
    def joins(self) -> bool:
        """Whether matching requires a join rather than just a per-row expression."""
        return self._method.joins

    def subquery(self, text: Sql, columns: Sequence[str | None], name: str) -> Sql:
        """Build a subquery for ``columns`` of the dictionary rows that match one text; None selects the offset.

        The UDFs and temp views it needs are registered in the session with ``name`` as their prefix.
        """
        return self._method.subquery(
            text, [column or "_offset" for column in columns], name
        )


class _AutomatonMatcher:
    """Matches a dictionary within the size limit using a broadcast Aho-Corasick automaton, with no shuffle."""

    def __init__(self, entries: DataFrame, entry: str, arrow_table: pa.Table):
        rows_by_entry = {}
        for row_index, value in enumerate(arrow_table[entry].to_pylist()):
            rows_by_entry.setdefault(value, []).append(row_index)
        # The automaton yields every occurrence, so handle single-character entries separately to avoid a step per char.
        automaton = ahocorasick.Automaton()
        single_chars = {}
        for value, row_indices in rows_by_entry.items():
            if len(value) == 1:
                single_chars[value] = row_indices[0]
            else:
                automaton.add_word(value, (row_indices[0], len(value) - 1))
        automaton.make_automaton()
        duplicates = {
            row_indices[0]: row_indices
            for row_indices in rows_by_entry.values()
            if len(row_indices) > 1
        }

        # Each batch's result is held in memory, so if an entry has many duplicates, expand them with a join instead.
        self._entry, self._joined_rows = entry, None
        if any(
            len(row_indices) > _MAX_COPIES_IN_BATCH
            for row_indices in duplicates.values()
        ):
            self._joined_rows = F.broadcast(entries)
            entries, arrow_table, duplicates = (
                entries.select(entry),
                arrow_table.select([entry]),
                {},
            )
        broadcast_state = entries.sparkSession.sparkContext.broadcast(
            (automaton, single_chars, duplicates, arrow_table)
        )

        @F.arrow_udf(
            ArrayType(
                StructType([*entries.schema.toNullable()]).add("_offset", "integer")
            )
        )
        def find_entries(texts: pa.Array) -> pa.Array:
            return _find_entries(texts, *broadcast_state.value)

        self._spark, self._find, self.joins = (
            entries.sparkSession,
            find_entries,
            self._joined_rows is not None,
        )

    def match(self, df: DataFrame, text: Sql) -> DataFrame:
        matches = df.select("*", F.inline(self._find(F.expr(text))))
        return (
            matches
            if self._joined_rows is None
            else matches.join(self._joined_rows, self._entry)
        )

    def groups(self, df: DataFrame, text: Sql) -> DataFrame:
        if self._joined_rows is not None:
            return _wrap_matches_in_arrays(self.match(df, text), self._joined_rows)
        # The generator blocks predicate pushdown, which would otherwise evaluate the UDF twice per text.
        return df.withColumn("_found", F.explode(F.array(self._find(F.expr(text)))))

    def subquery(self, text: Sql, columns: Sequence[str], name: str) -> Sql:
        self._spark.udf.register(f"{name}_find", self._find)
        if self._joined_rows is None:
            row_struct = struct(
                **{
                    f"_{i}": f"found.{identifier(column)}"
                    for i, column in enumerate(columns)
                }
            )
            return (
                f"SELECT inline(transform({name}_find({text}), found -> {row_struct}))"
            )
        self._joined_rows.createOrReplaceTempView(f"{name}_entries")
        join_sql = f"(SELECT inline({name}_find({text}))) JOIN {name}_entries USING ({identifier(self._entry)})"
        return f"SELECT {', '.join(map(identifier, columns))} FROM {join_sql}"


def _wrap_matches_in_arrays(matches: DataFrame, entries: DataFrame) -> DataFrame:
    return matches.withColumn(
        "_found", F.array(F.struct(*map(identifier, entries.columns)))
    )


def _find_entries(
    texts: pa.Array,
    automaton: ahocorasick.Automaton,
    single_chars: dict[str, int],
    duplicates: dict[int, list[int]],
    arrow_table: pa.Table,
) -> pa.Array:
    row_indices = []
    match_offsets = []
    list_offsets = [0]
    for text in texts.to_pylist():
        matched_chars = single_chars.keys() & text if text and single_chars else ()
        first_offsets = {
            single_chars[char]: text.find(char) for char in sorted(matched_chars)
        }
        for end, (row_index, last_char_index) in (
            automaton.iter(text) if text and len(automaton) else ()
        ):
            first_offsets.setdefault(row_index, end - last_char_index)
        for row_index, offset in first_offsets.items():
            entry_indices = duplicates.get(row_index, (row_index,))
            row_indices += entry_indices
            match_offsets += [offset] * len(entry_indices)
        list_offsets.append(len(row_indices))
    matches = arrow_table.take(pa.array(row_indices, pa.int32()))
    columns = [
        *(column.combine_chunks() for column in matches.columns),
        pa.array(match_offsets, pa.int32()),
    ]
    return pa.ListArray.from_arrays(
        list_offsets,
        pa.StructArray.from_arrays(columns, [*matches.column_names, "_offset"]),
    )


class _PrefixJoinMatcher:
    """Matches a dictionary of any size by equi-joining its entries with the substrings that pass a prefix filter.

    Only these candidates, nearly all of them true positives, are shuffled, and they are deduplicated per text.
    """

    joins = True

    def __init__(self, entries: DataFrame, entry: str):
        self._entry = entry
        self._entries = written(entries)
        self._filter = PrefixFilter(self._entries.select(entry))

    def match(self, df: DataFrame, text: Sql) -> DataFrame:
        candidates = self._filter.likely_rows(df, text, self._entry, "_offset")
        return skew_join(candidates, self._entries, [self._entry])

    def groups(self, df: DataFrame, text: Sql) -> DataFrame:
        return _wrap_matches_in_arrays(self.match(df, text), self._entries)

    def subquery(self, text: Sql, columns: Sequence[str], name: str) -> Sql:
        self._filter.bits.createOrReplaceTempView(f"{name}_bits")
        self._entries.createOrReplaceTempView(f"{name}_entries")
        input_sql = f"SELECT {text} AS _text, (SELECT * FROM {name}_bits) AS _bits"
        candidates_sql = f"SELECT {self._filter.likely_entries('_text', '_bits')} AS _likely FROM ({input_sql})"
        exploded_sql = f"SELECT inline(array_compact(_likely)) AS (_piece, _offset) FROM ({candidates_sql})"
        join_sql = f"({exploded_sql}) JOIN {name}_entries ON _piece = {identifier(self._entry)}"
        return f"SELECT {', '.join(map(identifier, columns))} FROM {join_sql}"
