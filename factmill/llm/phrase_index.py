"""A positional inverted index for exact phrase and proximity search over a corpus.

The corpus is split into segments, each holding a few megabytes of whole documents. The index is a Parquet table with
one row per segment and term, storing the term's word positions in that segment. Even a very frequent term therefore has
its postings spread across segments. A search reads only the query terms and processes each segment independently.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factmill.llm.tables import deduplicate_by_id, limit_arrow_batch_size
from factmill.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    Words,
    as_bytes,
    as_strings,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from factmill.plans.workspace import written

# A segment's id is its first doc_id. Each segment has one metadata row, with a null term, of doc ids and word counts.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "positions": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "n_words": pa.list_(pa.int64()),
    }
)
_POSITION_DTYPE = np.dtype("<u4")

_MATCH_SCHEMA = "phrase string, doc_id long, first_word long, last_word long"

# Batch sizes within a task: bytes of text to tokenize, and candidate match start positions to test.
_TOKENIZE_BATCH_BYTES = 2**19
_CANDIDATE_BATCH_SIZE = 2**18


def split_words(text: Column | str) -> Column:
    """Tokenize text like the index does: runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased."""
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def _encode_terms(docs: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a segment, returning its terms, the term id of each word and the word count of each document.

    Tokenizing uses many times the memory of the input text, so it is done in small batches.
    """
    tokenized = (
        Words(batch["text"], ALPHANUMERIC_TRANSLATION)
        for batch in rebatch_by_text_size([docs], _TOKENIZE_BATCH_BYTES)
    )
    strings, counts = zip(*((words.strings(), words.counts) for words in tokenized))
    chunks = pa.chunked_array(strings).dictionary_encode().chunks or [
        strings[0].dictionary_encode()
    ]
    term_ids = np.concatenate([chunk.indices for chunk in chunks], dtype=np.int64)
    return chunks[-1].dictionary, term_ids, np.concatenate(counts)


def _index_segment(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, keys, n_words = _encode_terms(docs)
    # Arrow's memory pool retains freed memory, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    byte_offsets = counts_to_offsets(np.bincount(keys)) * _POSITION_DTYPE.itemsize
    keys <<= 32
    keys += np.arange(len(keys), dtype=_POSITION_DTYPE)
    keys.sort()
    postings = as_strings(keys.astype(_POSITION_DTYPE), byte_offsets, pa.binary())
    doc_ids = docs["doc_id"].to_numpy()
    null_lists = pa.nulls(len(terms), pa.list_(pa.int64()))
    yield pa.RecordBatch.from_pylist(
        [{"segment": doc_ids[0], "doc_ids": doc_ids, "n_words": n_words}], _INDEX_SCHEMA
    )
    yield pa.record_batch(
        [np.full(len(terms), doc_ids[0]), terms, postings, null_lists, null_lists],
        _INDEX_SCHEMA,
    )


class _Segment:
    """One segment's postings for a vocabulary, stored as a sorted array of packed (term id, position) keys."""

    def __init__(self, postings: pa.Table, vocabulary: pa.Array):
        posting_lists = postings["positions"].take(
            pc.index_in(vocabulary, postings["term"])
        )
        data, byte_offsets = as_bytes(posting_lists.combine_chunks())
        self._positions = data.view(_POSITION_DTYPE)
        self._edges = byte_offsets // _POSITION_DTYPE.itemsize
        self._counts = np.diff(self._edges)
        keys = (
            np.repeat(np.arange(len(vocabulary)), self._counts) << 32
        ) + self._positions
        self._keys = np.append(keys, len(vocabulary) << 32)

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or at least 2 ** 32 if there is none."""
        return self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)] - (
            term_ids << 32
        )

    def find(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as arrays of phrase index, first position and last position.

        Phrase ``k`` consists of ``term_ids[offsets[k]:offsets[k + 1]]``.
        """
        counts = self._counts[term_ids]
        min_counts = np.minimum.reduceat(counts, offsets[:-1])
        candidates = np.flatnonzero(min_counts)
        batch_ids = (
            np.cumsum(min_counts[candidates] * (slop + 1)) // _CANDIDATE_BATCH_SIZE
        )
        for phrase_ids in np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1):
            lengths = offsets[phrase_ids + 1] - offsets[phrase_ids]
            phrase_idx, first, last = self._intersect(
                term_ids[concat_ranges(offsets[phrase_ids], lengths)], lengths, slop
            )
            yield phrase_ids[phrase_idx], first, last

    def _intersect(
        self, term_ids: np.ndarray, lengths: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Shift each posting list back by its term's offset in the phrase and intersect the lists, rarest term first."""
        phrase_starts = counts_to_offsets(lengths)[:-1]
        max_length = lengths.max(initial=0)
        frequency_order = np.lexsort(
            (self._counts[term_ids], np.repeat(phrase_starts, lengths))
        )
        sorted_terms = term_ids[frequency_order]
        offsets = concat_ranges(0, lengths)[frequency_order]

        rarest_terms = sorted_terms[phrase_starts]
        phrase_idx = np.repeat(np.arange(len(lengths)), self._counts[rarest_terms])
        latest_starts = (
            self._positions[
                concat_ranges(self._edges[rarest_terms], self._counts[rarest_terms])
            ]
            - offsets[phrase_starts][phrase_idx]
        )
        first = latest_starts[:, None] - np.arange(slop + 1)
        phrase_idx, first = np.divmod(
            np.unique(((phrase_idx[:, None] << 32) + first)[first >= 0]), 2**32
        )
        for step in range(max_length):
            term_idx = phrase_starts[phrase_idx] + np.minimum(
                step, lengths[phrase_idx] - 1
            )
            expected = first + offsets[term_idx]
            is_match = self._next(
                sorted_terms[term_idx], expected
            ) <= expected + slop * (offsets[term_idx] > 0)
            phrase_idx = phrase_idx[is_match]
            first = first[is_match]

        # With slop, words can all be near their expected positions yet out of order, so verify the order word by word.
        last = first.copy() if slop else first + lengths[phrase_idx] - 1
        for offset in range(1, max_length if slop else 0):
            is_active = offset < lengths[phrase_idx]
            last[is_active] = self._next(
                term_ids[phrase_starts[phrase_idx[is_active]] + offset],
                last[is_active] + 1,
            )
            is_match = last - first <= offset + slop
            phrase_idx = phrase_idx[is_match]
            first = first[is_match]
            last = last[is_match]
        return phrase_idx, first, last


class PhraseIndex:
    """A phrase index stored at ``path``, as written by :meth:`build`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 6 * 2**20
    ) -> "PhraseIndex":
        """Index every word of ``docs`` (``doc_id``, ``text``) without a shuffle. A null text is treated as empty.

        Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in rebatch_by_text_size(batches, segment_bytes):
                yield from _index_segment(segment)

        texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
        index_df = limit_arrow_batch_size(texts).mapInArrow(
            index_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        index_df.write.option("parquet.block.size", 32 * 2**20).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each indexed ``doc_id`` with its word count, ``n_words``."""
        doc_lengths = self._rows.where("term IS NULL").select(
            F.inline(F.arrays_zip("doc_ids", "n_words"))
        )
        return doc_lengths.toDF("doc_id", "n_words")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 32 * 2**20
    ) -> DataFrame:
        """Find all matches of each distinct ``phrase``, with ``doc_id`` and zero-based ``first_word`` and ``last_word``.

        A match contains the phrase's words in order, with at most ``slop`` other words between them in total. Only the
        shortest match is returned for each start position. Phrases are returned as their tokens joined by spaces, and
        a phrase without tokens never matches. Phrases are broadcast in blocks of about ``block_bytes``.
        """
        normalized_phrase = F.array_join(split_words("phrase"), " ").alias("phrase")
        phrases = written(
            phrases.select(normalized_phrase).where("phrase != ''").distinct()
        )
        n_blocks = math.ceil(
            (phrases.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0) / block_bytes
        )
        block_matches = (
            self._search_block(
                phrases.where(F.pmod(F.xxhash64("phrase"), n_blocks) == block), slop
            )
            for block in range(n_blocks)
        )
        return functools.reduce(
            DataFrame.union,
            block_matches,
            self._spark.createDataFrame([], _MATCH_SCHEMA).limit(0),
        )

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        phrase_texts = phrases.toArrow()["phrase"].combine_chunks()
        words = pc.split_pattern(phrase_texts, " ")
        encoded = words.flatten().dictionary_encode()
        broadcast_phrases = self._spark.sparkContext.broadcast(
            (phrase_texts, encoded.dictionary, encoded.indices, words.offsets)
        )

        def search_segment(rows: pa.Table) -> pa.Table:
            phrase_texts, vocabulary, *encoded_phrases = broadcast_phrases.value
            metadata = rows.filter(rows["term"].is_null())
            doc_ids, n_words = (
                pc.list_flatten(metadata[name]).to_numpy()
                for name in ("doc_ids", "n_words")
            )
            match_batches = _Segment(rows, vocabulary).find(
                *(array.to_numpy().astype(np.int64) for array in encoded_phrases), slop
            )
            phrase_idx, first, last = map(np.concatenate, zip(*match_batches))
            doc_starts = counts_to_offsets(n_words)
            doc_idx = np.searchsorted(doc_starts, first, "right") - 1
            matches = {
                "doc_id": doc_ids[doc_idx],
                "first_word": first - doc_starts[doc_idx],
                "last_word": last - doc_starts[doc_idx],
            }
            return pa.table(
                {"phrase": phrase_texts.take(phrase_idx), **matches}
            ).filter(last < doc_starts[doc_idx + 1])

        query_terms = phrases.select(
            F.explode(
                F.array_append(F.split("phrase", " "), F.lit(None).cast("string"))
            )
        ).distinct()
        postings = self._rows.join(
            F.broadcast(query_terms),
            F.col("term").eqNullSafe(F.col("col")),
            "left_semi",
        )
        matches = written(
            postings.groupBy("segment").applyInArrow(search_segment, _MATCH_SCHEMA)
        )
        broadcast_phrases.unpersist()
        return matches
