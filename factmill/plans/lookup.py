"""Look up every token of a row in a table, without exploding the row where possible."""

import json
import uuid
import zlib
from collections.abc import Collection, Iterable, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from factmill.functions.arrays import each, let
from factmill.functions.quoting import Sql, literal, struct
from factmill.plans.key_store import KeyStore
from factmill.plans.sizing import SizeLimit
from factmill.plans.skew import skew_join
from factmill.plans.workspace import new_folder_path

INLINE_LIMIT = SizeLimit(rows=100_000, bytes=4 * 2**20)

_KEYS_PER_BUCKET = 3


def _lookup_values(keys: pa.Array, store: KeyStore) -> pa.Array:
    """Replace the keys in nested lists with their values."""
    if not pa.types.is_list(keys.type):
        return store.get(keys)
    offsets = np.cumsum([0, *keys.value_lengths().fill_null(0).to_numpy()])
    return pa.ListArray.from_arrays(
        offsets, _lookup_values(keys.flatten(), store), mask=keys.is_null()
    )


def _serialize_buckets(
    keys: Collection[str], values: Iterable[object], hashes: Iterable[int]
) -> str:
    """Serialize entries as a JSON array of small maps, bucketed by key hash because Spark map lookups are linear scans."""
    buckets = [{} for _ in range(len(keys) // _KEYS_PER_BUCKET + 1)]
    for key, value, key_hash in zip(keys, values, hashes):
        buckets[key_hash % len(buckets)][key] = value
    return json.dumps(buckets, separators=(",", ":"))


def _build_text_subsets(
    texts: pa.ListArray, store: KeyStore, ngram_sizes: Collection[int]
) -> pa.Array:
    """For each word list, serialize as hash buckets the stored entries that match its n-grams of the given sizes."""
    words = texts.flatten()
    word_counts = texts.value_lengths().fill_null(0).to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    subsets = [{} for _ in word_counts]
    for n in (n for n in ngram_sizes if n <= len(words)):
        ngrams = pc.binary_join_element_wise(
            *(words.slice(k, len(words) - n + 1) for k in range(n)), " "
        )
        values = store.get(ngrams)
        hits = pc.indices_nonzero(values.is_valid()).to_numpy()
        for text_idx, key, value in zip(
            text_indices[hits],
            ngrams.take(hits).to_pylist(),
            values.take(hits).to_pylist(),
        ):
            subsets[text_idx][key] = value
    return pa.array(
        [
            _serialize_buckets(
                subset, subset.values(), map(zlib.crc32, map(str.encode, subset))
            )
            for subset in subsets
        ],
        "string",
    )


def _map_with_buckets(
    items: Sql, key: Sql, result: Sql, hash_expr: Sql = "hash(key)"
) -> Sql:
    item_result = let(
        key=key,
        value=f"try_element_at(_buckets[int(pmod({hash_expr}, size(_buckets)))], key)",
        then=result,
    )
    return each(items, f"items -> {each('items', f'item -> {item_result}')}")


class Lookup:
    """A lookup table for the elements of nested arrays, with a unique string ``key`` and a ``value`` of any type.

    A table within ``limit`` is inlined into the query plan as a literal, which avoids a shuffle. For a larger table,
    ``content`` is None and the table is joined with the exploded keys. Regrouping exploded rows on a stream would
    require state, so streams instead read the table from a :class:`KeyStore` using point lookups.
    ``by_key`` uses the store for batch input too, which suits rows that are passed to Python anyway.
    """

    def __init__(
        self, table: DataFrame, limit: SizeLimit = INLINE_LIMIT, by_key: bool = False
    ):
        self._table = table.select("key", "value")
        self._by_key = by_key
        self.content = limit.fetch(self._table.withColumn("hash", F.hash("key")))
        self._buckets = (
            None
            if self.content is None
            else _serialize_buckets(*self.content.to_pydict().values())
        )
        self._layout = (
            f"array<map<string,{self._table.schema['value'].dataType.simpleString()}>>"
        )

    def map(
        self, df: DataFrame, items: Sql, key: Sql, result: Sql, output_col: str
    ) -> DataFrame:
        """Look up each element of an array of arrays and add the results as ``output_col``.

        ``key`` is an expression over ``item``. ``result`` is an expression over ``item``, ``key`` and ``value``, where
        ``value`` is null if the key is not in the table.
        """
        if self._buckets is None:
            items_df = df.withColumn("_items", F.expr(items))
            keys = F.expr(
                f"transform(_items, items -> transform(items, item -> {key}))"
            )
            values_df = (
                self._found_in_store
                if self._by_key or df.isStreaming
                else self._found_by_join
            )(items_df, keys)
            item_result = let(key=key, then=result)
            mapped = f"zip_with(_items, _found, (items, found) -> zip_with(items, found, (item, value) -> {item_result}))"
            return values_df.withColumn(output_col, F.expr(mapped)).drop(
                "_items", "_found"
            )
        buckets = F.from_json(F.lit(self._buckets), self._layout)
        mapped = F.expr(_map_with_buckets(items, key, result))
        return (
            df.withColumn("_buckets", buckets)
            .withColumn(output_col, mapped)
            .drop("_buckets")
        )

    def inlined(self, items: Sql, key: Sql, result: Sql, subset: Sql) -> Sql:
        """Return :meth:`map` as a single expression, inlining a table within the limit and using ``subset`` otherwise."""
        buckets, hash_expr = (
            (subset, "crc32(key)")
            if self._buckets is None
            else (literal(self._buckets), "hash(key)")
        )
        parsed = f"from_json({buckets}, {literal(self._layout)})"
        return let(
            _buckets=parsed, then=_map_with_buckets(items, key, result, hash_expr)
        )

    def excerpt(self, words: Sql) -> Sql:
        """Select the subset of the table needed for one text: entries keyed by space-joined n-grams of its ``words``.

        This calls a Python UDF, so it must not be used inside a lambda, and ``words`` must not contain nested lambdas.
        """
        return f"{self._excerpt_function}({words})"

    @cached_property
    def _excerpt_function(self) -> str:
        store = self._store
        udf_name = f"excerpt_{uuid.uuid4().hex}"
        (ngram_sizes,) = self._table.agg(
            F.collect_set(F.regexp_count("key", F.lit(" ")) + 1)
        ).first()

        @F.arrow_udf("string")
        def build_subsets(texts: pa.Array) -> pa.Array:
            return _build_text_subsets(texts, store.value, ngram_sizes)

        self._table.sparkSession.udf.register(udf_name, build_subsets)
        return udf_name

    @cached_property
    def _store(self) -> Broadcast:
        # Workers reuse broadcast values across tasks, which preserves the store's block cache.
        spark = self._table.sparkSession
        return spark.sparkContext.broadcast(
            KeyStore.write(self._table, new_folder_path(spark, "lookup"))
        )

    def _found_in_store(self, df: DataFrame, keys: Column) -> DataFrame:
        store = self._store
        return_type = ArrayType(
            ArrayType(self._table.schema.toNullable()["value"].dataType)
        )

        @F.arrow_udf(return_type)
        def look_up(keys: pa.Array) -> pa.Array:
            return _lookup_values(keys, store.value).cast(to_arrow_type(return_type))

        # Exploding a one-element array keeps the nested lambdas out of the Python UDF call, where Spark cannot plan them.
        return df.withColumn("_found", F.explode(F.array(keys))).withColumn(
            "_found", look_up("_found")
        )

    def _found_by_join(self, df: DataFrame, keys: Column) -> DataFrame:
        # Identify each row by a digest of its keys: unlike a generated ID, it is deterministic across task retries.
        keyed_df = df.withColumn("_keys", keys).withColumn(
            "_digest", F.unhex(F.sha2(F.to_json("_keys"), 256))
        )

        def collect_ordered(position_col: str) -> Column:
            # An empty array explodes into one row with a null position, which the slice removes.
            sorted_values = F.sort_array(
                F.collect_list(F.struct(position_col, "value"))
            )["value"]
            return F.slice(sorted_values, 1, F.count(position_col).cast("int"))

        exploded_df = (
            keyed_df.select("_digest", "_keys")
            .distinct()
            .select("_digest", F.posexplode_outer("_keys").alias("outer", "keys"))
            .select(
                "_digest", "outer", F.posexplode_outer("keys").alias("inner", "key")
            )
        )
        values_df = (
            skew_join(exploded_df, self._table, ["key"], "left")
            .groupBy("_digest", "outer")
            .agg(collect_ordered("inner").alias("value"))
            .groupBy("_digest")
            .agg(collect_ordered("outer").alias("_found"))
        )
        return skew_join(keyed_df, values_df, ["_digest"], "left").drop(
            "_keys", "_digest"
        )


class DeferredLookup(NamedTuple):
    """A deferred call to :meth:`Lookup.map`. ``spelling`` is the expression that normalizes ``word`` to its key form."""

    table: Lookup
    items: Sql
    key: Sql
    result: Sql
    spelling: Sql = "word"


Recipe = Mapping[str, Sql | DeferredLookup]
"""Ordered, named steps, each of which may reference earlier ones. The last step is the result."""


def with_recipe_column(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Add the result of a recipe as a column named after its last step."""
    for name, step in recipe.items():
        if isinstance(step, DeferredLookup):
            df = step.table.map(df, step.items, step.key, step.result, name)
        else:
            df = df.withColumn(name, F.expr(step))
    return df.drop(*list(recipe)[:-1])


def recipe_to_expression(recipe: Recipe, words: Sql) -> Sql:
    """Compile a recipe into a single expression. All of its lookup keys must be n-grams of ``words``.

    For a table over its size limit, the expression first fetches the relevant subset with :meth:`Lookup.excerpt`.
    """
    bindings, subsets = dict(recipe), {}
    for name, step in recipe.items():
        if isinstance(step, DeferredLookup):
            bindings[name] = step.table.inlined(
                step.items, step.key, step.result, f"_excerpts.{name}"
            )
            if step.table.content is None:
                subsets[name] = step.table.excerpt(
                    each(words, f"word -> {step.spelling}")
                )
    last_step = bindings.popitem()[1]
    result = let(**bindings, then=last_step)
    return let(_excerpts=struct(**subsets), then=result) if subsets else result
