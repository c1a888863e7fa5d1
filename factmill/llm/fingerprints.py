"""I-Match fingerprints: hashes of the terms in a text that are neither common nor rare in the corpus.

The first signature of a fingerprint follows Chowdhury et al., "Collection statistics for fast duplicate document
detection" (2002): it hashes the sorted distinct terms within an inverse document frequency (IDF) band. It ignores
word order, repetition, stop words and typos, but changes whenever an in-band term does. Following Kołcz et al.,
"Improved robustness of signature-based near-replica detection via lexicon randomization" (2004), the other signatures
hash the terms in random subsets of that lexicon, so an edit leaves some of them unchanged.

A fixed-size subset would match no terms in a short text and too many in a long one. Each subset therefore has nested
levels, each a random half of the previous one, and a text uses the smallest level that contains enough of its terms.

A term is a lowercased run of ASCII letters, digits and non-ASCII characters, identified by its 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.llm.tables import limit_arrow_batch_size
from factmill.llm.words import (
    GOLDEN_GAMMA,
    ALPHANUMERIC_TRANSLATION,
    Words,
    as_lists,
    counts_to_offsets,
    concat_ranges,
    mix64,
    rebatch_by_text_size,
)
from factmill.plans.sizing import SizeLimit
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

LEXICON_LIMIT = SizeLimit(rows=2_000_000, bytes=64 * 2**20)

_TERMS_PER_PARTIAL_COUNT = 2**20
_MAX_HALVINGS = 32


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary, each text's ascending indices into it, and the distinct term count per text."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC_TRANSLATION)
    encoded = pc.dictionary_encode(words.hashes().view(np.int64))
    terms, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    keys = np.sort(
        np.repeat(np.arange(len(texts)) << 32, words.counts)
        + inverse[encoded.indices.to_numpy()]
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return terms, keys & (2**32 - 1), np.bincount(keys >> 32, minlength=len(texts))


def _iter_term_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in rebatch_by_text_size(
        pa.table({"text": texts}).to_batches(), per_row=256
    ):
        yield _distinct_terms(batch["text"])


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each ``term`` with ``documents``, the number of rows whose ``text`` contains it."""

    def merge_counts(batch_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(batch_counts)
            .group_by("term", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return sums.rename_columns({"documents_sum": "documents"}).to_batches()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = []
        for batch in rebatch_by_text_size(batches):
            terms, term_indices, _ = _distinct_terms(batch["text"])
            batch_counts.append(
                pa.table({"term": terms, "documents": np.bincount(term_indices)})
            )
            if sum(map(len, batch_counts)) > _TERMS_PER_PARTIAL_COUNT:
                yield from merge_counts(batch_counts)
                batch_counts = []
        yield from merge_counts(batch_counts) if batch_counts else ()

    partial_counts = limit_arrow_batch_size(docs.select("text")).mapInArrow(
        count_terms, "term long, documents long"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))


def build_idf_band_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    min_documents: int = 2,
) -> DataFrame:
    """Return each ``term`` that occurs in at least ``min_documents`` rows and has an ``idf`` within the band.

    IDF is ln(total rows / rows containing the term). Every row is counted, including duplicates and rows without
    text, and only ``text`` is read. Empty input produces an empty lexicon.
    """
    idf = F.log(F.lit(docs.count()) / F.col("documents")).alias("idf")
    terms = (
        document_frequencies(docs)
        .filter(F.col("documents") >= min_documents)
        .select("term", idf)
    )
    return written(
        terms.filter(F.round("idf", 9).between(round(min_idf, 9), round(max_idf, 9)))
    )


@dataclass(frozen=True)
class SubsetConfig:
    """Settings for ``count`` random lexicon subsets, each used at the smallest level with ``min_terms`` of a text's terms.

    Two texts share a signature with probability slightly below ``J ** min_terms``, where ``J`` is the Jaccard
    similarity of their terms. Increase ``min_terms`` if a single matching signature should imply a near duplicate.
    """

    count: int = 24
    min_terms: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.count < 0 or self.min_terms < 1 or self.seed < 0:
            raise ValueError(
                "count and seed must not be negative, and min_terms must be positive."
            )

    def halvings(self, terms: np.ndarray, subset_index: int) -> np.ndarray:
        """Return each term's level: the number of times the subset can be halved and still contain it."""
        salt = mix64(
            np.array([self.seed * self.count + subset_index + 1], np.uint64)
            * GOLDEN_GAMMA
        )
        random_bits = mix64(terms.view(np.uint64) ^ salt) >> np.uint64(
            64 - _MAX_HALVINGS
        )
        return (_MAX_HALVINGS - np.frexp(random_bits)[1]).astype(np.int8)

    def sign(
        self, terms: np.ndarray, term_indices: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        """Compute one fingerprint per text from its ascending ``term_indices`` into ``terms``."""
        text_indices = np.repeat(np.arange(len(counts)), counts)
        n_texts = len(counts)
        bin_offsets = text_indices * (_MAX_HALVINGS + 1)
        signatures = [_hash_term_lists(terms[term_indices], counts, 0)]
        for subset_index in range(self.count):
            term_levels = self.halvings(terms, subset_index)[term_indices]
            level_counts = np.bincount(
                bin_offsets + term_levels, minlength=n_texts * (_MAX_HALVINGS + 1)
            ).reshape(n_texts, -1)
            text_levels = (
                counts[:, None] - level_counts.cumsum(axis=1) >= self.min_terms
            ).sum(axis=1, dtype=np.int8)
            selected = np.flatnonzero(term_levels >= np.repeat(text_levels, counts))
            signatures.append(
                _hash_term_lists(
                    terms[term_indices[selected]],
                    np.bincount(text_indices[selected], minlength=n_texts),
                    subset_index + 1,
                )
            )
        return pa.array(
            [
                row.tobytes().hex("-", 8)
                for row in np.column_stack(signatures).astype(">u8")
            ],
            pa.string(),
        )


def _hash_term_lists(terms: np.ndarray, counts: np.ndarray, salt: int) -> np.ndarray:
    """Return an order-sensitive hash of each list in the flattened ``terms``, given the list lengths in ``counts``."""
    positional_hashes = mix64(
        terms.view(np.uint64) + concat_ranges(1, counts).view(np.uint64) * GOLDEN_GAMMA
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), positional_hashes.cumsum()))
    return mix64(np.diff(prefix_sums[counts_to_offsets(counts)]) + np.uint64(salt + 1))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of signatures that two fingerprints share, from 0 to 1."""
    return F.size(
        F.array_intersect(F.split(first, "-"), F.split(second, "-"))
    ) / F.size(F.split(first, "-"))


class Fingerprinter:
    """Fingerprints texts using a ``lexicon``, such as one from :func:`build_idf_band_lexicon`.

    Fingerprints computed with the same lexicon are comparable. A lexicon within ``limit`` is broadcast, so no text is
    shuffled. A larger one falls back to a join, with identical results.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        subsets: SubsetConfig = SubsetConfig(),
        limit: SizeLimit = LEXICON_LIMIT,
    ):
        self._lexicon = lexicon.select("term")
        self._subsets = subsets
        self._shared = None
        if (lexicon_table := limit.fetch(self._lexicon)) is not None:
            self._shared = lexicon.sparkSession.sparkContext.broadcast(
                np.sort(lexicon_table["term"].to_numpy())
            )

    def __call__(
        self, docs: DataFrame, text: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Add an ``output`` column with the fingerprint of the full ``text``, as hyphen-separated hex signatures.

        All rows and other columns are preserved, and identical texts get identical fingerprints. A text with fewer
        than ``min_terms`` lexicon terms is fingerprinted using all its terms, so such texts are not all treated as
        duplicates of each other. Null, empty and other texts with no terms share a single fingerprint.
        """
        if self._shared is None:
            return self._by_join(limit_arrow_batch_size(docs), text, output)
        subsets = self._subsets
        broadcast_lexicon = self._shared

        @F.arrow_udf("string")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            fingerprints = [pa.array([], pa.string())]
            for terms, term_indices, counts in _iter_term_batches(texts):
                in_lexicon = (
                    broadcast_lexicon.value.searchsorted(terms, "right")
                    > broadcast_lexicon.value.searchsorted(terms)
                )[term_indices]
                in_band_counts = np.diff(
                    counts_to_offsets(in_lexicon)[counts_to_offsets(counts)]
                )
                use_all_terms = in_band_counts < subsets.min_terms
                selected_indices = term_indices[
                    in_lexicon | np.repeat(use_all_terms, counts)
                ]
                fingerprints.append(
                    subsets.sign(
                        terms,
                        selected_indices,
                        np.where(use_all_terms, counts, in_band_counts),
                    )
                )
            return pa.concat_arrays(fingerprints)

        return limit_arrow_batch_size(docs).withColumn(
            output, compute_fingerprints(text)
        )

    def _by_join(self, docs: DataFrame, text: str, output: str) -> DataFrame:
        subsets = self._subsets

        @F.arrow_udf("array<long>")
        def extract_terms(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    as_lists(terms[indices], counts_to_offsets(counts))
                    for terms, indices, counts in _iter_term_batches(texts)
                ]
            )

        @F.arrow_udf("string")
        def compute_fingerprints(term_lists: pa.Array) -> pa.Array:
            terms, term_indices = np.unique(
                term_lists.flatten().to_numpy(), return_inverse=True
            )
            return subsets.sign(
                terms, term_indices, term_lists.value_lengths().to_numpy()
            )

        keyed_rows = docs.select(
            F.struct("*").alias("row"),
            F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"),
        )
        text_terms = written(
            keyed_rows.select(
                "digest", extract_terms(F.col("row")[text]).alias("terms")
            ).distinct()
        )
        matched_terms = skew_join(
            text_terms.select("digest", F.explode("terms").alias("term")),
            self._lexicon,
            ["term"],
        )
        in_band_terms = matched_terms.groupBy("digest").agg(
            F.sort_array(F.collect_set("term")).alias("in_band")
        )
        selected_terms = F.when(
            F.size("in_band") >= subsets.min_terms, F.col("in_band")
        ).otherwise(F.col("terms"))
        fingerprints = text_terms.join(in_band_terms, "digest", "left").select(
            "digest", compute_fingerprints(selected_terms).alias("fingerprint")
        )
        output_row = F.col("row").withField(output, F.col("fingerprint")).alias("row")
        return (
            skew_join(keyed_rows, fingerprints, ["digest"])
            .select(output_row)
            .select("row.*")
        )
