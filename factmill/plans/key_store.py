"""A large key-value table that supports point lookups from Spark tasks.

Spark sorts the rows by the CRC-32 of their keys into small Parquet files (blocks) and writes an index of each block's
hash range. A task reads the index once, loads only the blocks that may contain its keys, and binary searches them.
The cost of a batch therefore depends on its own keys and is nearly independent of the table size.
"""

import zlib
from collections import OrderedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from factmill.sources.files import get_arrow_fs_and_path, qualify_path


class KeyStore:
    """Reader for a table saved to ``folder`` by :meth:`write`, with an LRU block cache of ``cache_bytes``.

    ``bytes_read`` counts the bytes that this instance has read from storage.
    """

    def __init__(
        self, folder: str, value_type: pa.DataType, cache_bytes: int = 128 * 2**20
    ):
        self._folder = folder
        self._value_type = value_type
        self._room = cache_bytes
        self._index, self._blocks = None, OrderedDict()
        self.bytes_read = 0

    @classmethod
    def write(
        cls, df: DataFrame, folder: str, rows_per_block: int = 8192
    ) -> "KeyStore":
        """Write a table with a unique string or binary ``key`` and a ``value`` of any type. Null keys are dropped."""
        spark = df.sparkSession
        folder = qualify_path(df.sparkSession, folder)
        hashed_df = df.dropna(subset="key").select(
            F.crc32("key").alias("hash"), "key", "value"
        )
        sorted_df = hashed_df.repartitionByRange("hash").sortWithinPartitions("hash")
        sorted_df.write.option("maxRecordsPerFile", rows_per_block).parquet(
            f"{folder}/blocks"
        )
        by_block = (
            spark.read.schema(hashed_df.schema)
            .parquet(f"{folder}/blocks")
            .groupBy("_metadata.file_name")
        )
        index_df = by_block.agg(
            F.min("hash").alias("first"), F.max("hash").alias("last")
        )
        index_df.coalesce(1).write.parquet(f"{folder}/index")
        return cls(
            folder, to_arrow_type(hashed_df.schema.toNullable()["value"].dataType)
        )

    def get(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, or null if the key is null or not in the table."""
        distinct_keys = keys.drop_null().unique().cast(pa.binary()).to_pylist()
        hashes = np.unique(np.fromiter(map(zlib.crc32, distinct_keys), np.int64))
        index = self._read_index()
        starts = hashes.searchsorted(index["first"])
        ends = hashes.searchsorted(index["last"], "right")
        candidates = []
        # Visit cached blocks first, so that loading the others does not evict them just before they are needed.
        for k in sorted(
            np.flatnonzero(starts < ends),
            key=lambda k: index["file_name"][k].as_py() not in self._blocks,
        ):
            block = self._read_block(index["file_name"][k].as_py())
            probe_hashes = hashes[starts[k] : ends[k]]
            block_hashes = block["hash"].to_numpy()
            offsets = block_hashes.searchsorted(probe_hashes)
            counts = block_hashes.searchsorted(probe_hashes, "right") - offsets
            candidates.append(
                block.take(
                    np.arange(counts.sum())
                    + np.repeat(offsets - counts.cumsum() + counts, counts)
                )
            )
        if not candidates:
            return pa.nulls(len(keys), self._value_type)
        rows = pa.concat_tables(candidates)
        return (
            rows["value"]
            .take(pc.index_in(keys, rows["key"], skip_nulls=True))
            .combine_chunks()
        )

    def _read_index(self) -> pa.Table:
        if self._index is None:
            file_system, path = get_arrow_fs_and_path(f"{self._folder}/index")
            names = (
                file_info.base_name
                for file_info in file_system.get_file_info(fs.FileSelector(path))
            )
            self._index = pa.concat_tables(
                self._read(f"index/{name}")
                for name in names
                if name.endswith(".parquet")
            )
        return self._index

    def _read_block(self, name: str) -> pa.Table:
        if name not in self._blocks:
            while self._room < 0:
                self._room += self._blocks.popitem(last=False)[1].nbytes
            self._blocks[name] = self._read(f"blocks/{name}")
            self._room -= self._blocks[name].nbytes
        self._blocks.move_to_end(name)
        return self._blocks[name]

    def _read(self, name: str) -> pa.Table:
        file_system, path = get_arrow_fs_and_path(f"{self._folder}/{name}")
        with file_system.open_input_file(path) as file:
            content = file.read_buffer()
        self.bytes_read += content.size
        return (
            pq.ParquetFile(pa.BufferReader(content))
            .read(use_threads=False)
            .combine_chunks()
        )
