"""Find candidate dictionary entries in a text using prefix Bloom filters.

At each position, increasingly long prefixes are probed until no longer entry starts with the prefix. The lengths from
one prefix width up to the next form a *length class*, and each probe also reports whether the prefix starts an entry in
its class. Only lengths in those classes are probed as full entries, so most positions need no full-entry probe even
with millions of entries.

The Bloom filters are capped at 28 MiB in total so that every task can hold them; fuller filters only produce more false
positives. Texts are processed as UTF-8 bytes, which preserves substring containment and allows constant-time access to
any position.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.functions.arrays import each, flat_map, let, scan
from factmill.functions.quoting import Sql, identifier, struct

# Filter name -> (prefix width in bytes or None for the full entry, max number of 64-bit words, bits set per key).
_FILTER_SPECS = {
    "_first_2": (2, 2**14, 1),
    "_first_4": (4, 2**17, 1),
    "_first_8": (8, 2**18, 2),
    "_first_12": (12, 2**19, 2),
    "_first_18": (18, 2**19, 2),
    "_whole": (None, 2**21, 6),
}
_PREFIX_WIDTHS = {name: width for name, (width, _, _) in _FILTER_SPECS.items() if width}
_LENGTH_RANGES = list(pairwise([*_PREFIX_WIDTHS.values(), 2**31 - 1]))
# Up to this many bytes, it is cheap to deduplicate hits by rescanning the text for an earlier occurrence.
SHORT_TEXT_LENGTH = 2**15


def _bit_mask(name: str, hash_expr: Sql, goes_on: bool = False) -> Sql:
    """Build a hash's mask within its filter word. ``goes_on`` selects the mask for entries beyond the length class."""
    base_shift = 42 if goes_on else 24
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {base_shift + 6 * i}) & 63))"
        for i in range(_FILTER_SPECS[name][2])
    )


def _might_contain(name: str, word: Sql, hash_expr: Sql, goes_on: bool = False) -> Sql:
    return f"~{word} & ({_bit_mask(name, hash_expr, goes_on)}) = 0"


class PrefixFilter:
    """Bloom filters over a single-column DataFrame of non-empty strings. ``bits`` holds their bit arrays in one row."""

    def __init__(self, entries: DataFrame):
        spark = entries.sparkSession
        entry_bytes = entries.toDF("entry").selectExpr("binary(entry) AS entry")
        count, lengths = entry_bytes.agg(
            F.count("*"), F.collect_set(F.length("entry"))
        ).first()
        self._lengths = sorted(lengths)
        self._sizes = {
            name: min(2 ** (4 * count).bit_length(), max_words)
            for name, (_, max_words, _) in _FILTER_SPECS.items()
        }

        mask_structs = []
        offsets = np.cumsum([0, *self._sizes.values()])
        for offset, name, (lower, upper) in zip(
            offsets, _FILTER_SPECS, [*_LENGTH_RANGES, (0, _LENGTH_RANGES[-1][1])]
        ):
            mask = f"if(size < {upper}, {_bit_mask(name, name)}, {_bit_mask(name, name, goes_on=True)})"
            mask_structs.append(
                struct(
                    word=f"{offset} + {self._place(name, name)}",
                    bits=f"if(size >= {lower}, {mask}, 0)",
                )
            )
        prefix_hashes = (
            f"xxhash64(substring(entry, 1, {width})) AS {name}"
            for name, width in _PREFIX_WIDTHS.items()
        )
        hashed = entry_bytes.selectExpr(
            "length(entry) AS size", *prefix_hashes, "xxhash64(entry) AS _whole"
        )
        word_masks = hashed.selectExpr(
            f"inline(array({', '.join(mask_structs)}))"
        ).filter("bits != 0")
        words = np.zeros(offsets[-1], np.int64)
        for batch in (
            word_masks.groupBy("word").agg(F.bit_or("bits")).toArrow().to_batches()
        ):
            words[batch[0].to_numpy()] = batch[1].to_numpy()
        arrays = [
            pa.ListArray.from_arrays([0, len(chunk)], chunk)
            for chunk in np.split(words, offsets[1:-1])
        ]
        self._arrays = {
            name: spark.createDataFrame(pa.table({name: array}))
            for name, array in zip(_FILTER_SPECS, arrays)
        }
        self.bits = spark.createDataFrame(
            pa.table({"bits": pa.StructArray.from_arrays(arrays, list(_FILTER_SPECS))})
        )

    def likely_rows(
        self, df: DataFrame, text: Sql, candidate_col: str, offset_col: str
    ) -> DataFrame:
        """Return one row per distinct candidate substring of each text, with its first offset in code points."""
        short_df = self._by_generators(
            df.filter(f"octet_length({text}) BETWEEN 1 AND {SHORT_TEXT_LENGTH}"), text
        )
        long_df = df.filter(f"octet_length({text}) > {SHORT_TEXT_LENGTH}").withColumn(
            "_bits", self.bits.scalar()
        )
        long_df = long_df.withColumn(
            "_likely", F.expr(self.likely_entries(text, "_bits"))
        )
        # Exploding a bare column makes Spark infer a non-empty filter, which would evaluate the search twice per text.
        long_df = long_df.select(
            *map(identifier, df.columns), F.inline(F.array_compact("_likely"))
        )
        return short_df.union(long_df).toDF(*df.columns, candidate_col, offset_col)

    def likely_entries(self, text: Sql, bits: Sql) -> Sql:
        """Return :meth:`likely_rows` for one text as an array expression. Runs in linear time, but without codegen."""
        substring = "substring(bytes, at, size)"
        word = f"words._whole[{self._place('_whole', 'code')}]"
        is_candidate = let(
            code=f"xxhash64({substring})", then=_might_contain("_whole", word, "code")
        )
        possible_lengths = self._lengths_of(self._classes_at("bytes", "at", "words"))
        candidate_lengths = f"filter({possible_lengths}, size -> at + size - 1 <= length(bytes) AND {is_candidate})"
        candidates = each(
            candidate_lengths,
            f"size -> {struct(piece=f'string({substring})', at='at')}",
        )
        is_first = (
            "NOT one.piece <=> get(by_piece, k - 1).piece AND is_valid_utf8(one.piece)"
        )
        first_hits = each(
            f"filter(by_piece, (one, k) -> {is_first})",
            f"one -> {struct(at='one.at', piece='one.piece')}",
        )
        gap_text = let(
            start="coalesce(get(firsts, k - 1).at, 1)",
            then="string(substring(bytes, start, one.at - start))",
        )
        return let(
            words=bits,
            bytes=f"binary(coalesce({text}, ''))",
            by_piece=f"sort_array({flat_map('sequence(1, greatest(length(bytes), 1))', f'at -> {candidates}')})",
            firsts=f"sort_array({first_hits})",
            offsets=scan(
                each("firsts", f"(one, k) -> length({gap_text})"), "0", "{state} + item"
            ),
            then=each(
                "firsts",
                f"(one, k) -> {struct(piece='one.piece', offset='offsets[k + 1]')}",
            ),
        )

    def _by_generators(self, df: DataFrame, text: Sql) -> DataFrame:
        """Find candidates without lambdas so that codegen emits nested loops. Each array is referenced only once."""
        input_cols = list(map(identifier, df.columns))
        substring = "substring(_bytes, _at, _size)"
        is_first_hit = (
            f"{_might_contain('_whole', '_word', '_code')} AND _at + _size - 1 <= length(_bytes) "
            f"AND is_valid_utf8(string({substring})) AND NOT contains(substring(_bytes, 1, _at + _size - 2), {substring})"
        )
        candidate = struct(
            piece=f"string({substring})",
            offset="length(string(substring(_bytes, 1, _at - 1)))",
        )
        bytes_df = df.selectExpr(*input_cols, f"binary({text}) AS _bytes")
        return (
            self._with_classes(
                bytes_df.selectExpr("*", "explode(sequence(1, length(_bytes))) AS _at")
            )
            .selectExpr("*", f"explode({self._lengths_of('_classes')}) AS _size")
            .selectExpr("*", f"xxhash64({substring}) AS _code")
            .withColumn("_word", self._word("_whole", "_code"))
            .selectExpr(
                *input_cols, "_bytes", "_at", "_size", f"{is_first_hit} AS _is_new"
            )
            .selectExpr(*input_cols, f"inline(if(_is_new, array({candidate}), NULL))")
        )

    def _with_classes(self, positions: DataFrame) -> DataFrame:
        """Add :meth:`_classes_at` as ``_classes``. Hashes are projected as columns so branches don't recompute them."""
        input_cols = list(map(identifier, positions.columns))
        class_mask = "0"
        has_longer_entry = "TRUE"
        for i, (name, width) in enumerate(_PREFIX_WIDTHS.items()):
            hash_expr = f"if({has_longer_entry}, xxhash64(substring(_bytes, _at, {width})), NULL)"
            positions = positions.selectExpr(
                *input_cols, f"{class_mask} AS _classes", f"{hash_expr} AS _code"
            )
            positions = positions.withColumn("_word", self._word(name, "_code"))
            class_mask = (
                f"_classes | if({_might_contain(name, '_word', '_code')}, {2**i}, 0)"
            )
            has_longer_entry = _might_contain(name, "_word", "_code", goes_on=True)
        return positions.selectExpr(*input_cols, f"{class_mask} AS _classes")

    def _classes_at(self, text_bytes: Sql, position: Sql, filters: Sql) -> Sql:
        """Build a bitmask of the length classes that may have an entry starting at ``position``."""
        class_mask = "0"
        for i, (name, width) in reversed(list(enumerate(_PREFIX_WIDTHS.items()))):
            word = f"{filters}.{name}[{self._place(name, 'code')}]"
            in_class = _might_contain(name, word, "code")
            has_longer_entry = _might_contain(name, word, "code", goes_on=True)
            hash_expr = f"xxhash64(substring({text_bytes}, {position}, {width}))"
            class_mask = let(
                code=hash_expr,
                then=f"if({in_class}, {2**i}, 0) | if({has_longer_entry}, {class_mask}, 0)",
            )
        return class_mask

    def _place(self, name: str, hash_expr: Sql) -> Sql:
        """Return the index of the filter word that a hash maps to."""
        return f"int({hash_expr} & {self._sizes[name] - 1})"

    def _word(self, name: str, hash_expr: Sql) -> Column:
        return F.get(self._arrays[name].scalar(), F.expr(self._place(name, hash_expr)))

    def _lengths_of(self, class_mask: Sql) -> Sql:
        """Return the entry lengths in the classes selected by ``class_mask``, plus those below the first class."""
        lengths_by_mask = [[n for n in self._lengths if n < _LENGTH_RANGES[0][0]]]
        for lower, upper in _LENGTH_RANGES:
            lengths_by_mask += [
                shorter + [n for n in self._lengths if lower <= n < upper]
                for shorter in lengths_by_mask
            ]
        arrays = ", ".join(
            f"CAST(array({', '.join(map(str, lengths))}) AS array<int>)"
            for lengths in lengths_by_mask
        )
        return f"array({arrays})[{class_mask}]"
