"""Vectorized tokenization of text batches within a task, on UTF-8 bytes and without a Python object per word."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _make_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Translation tables for the two tokenization modes. Both lowercase A-Z and treat non-ASCII bytes as part of a word.
WHITESPACE_TRANSLATION = _make_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[k]`` integers starting at ``starts[k]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from bytes and offsets, without copying the bytes."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's bytes and offsets; the inverse of :func:`as_strings`. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20, per_row: int = 16
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of ``text``, to bound the size of per-batch arrays.

    A batch ends with the row that reaches the target, regardless of input batch boundaries. Texts are never split. Each
    row adds ``per_row`` bytes of overhead, so that batches of empty texts are bounded too.
    """
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        cumulative_bytes = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + per_row
        )
        start = 0
        while (
            end := np.searchsorted(
                cumulative_bytes, cumulative_bytes[start] + remaining_bytes
            )
        ) <= len(batch):
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer = []
            remaining_bytes = target_bytes
            start = end
        if start < len(batch):
            buffer.append(pa.concat_batches([batch[start:]]))
            remaining_bytes -= cumulative_bytes[-1] - cumulative_bytes[start]
    if buffer:
        yield pa.concat_batches(buffer)


class Words:
    """A tokenized batch of texts. The words of text ``k`` start at index ``edges[k]``. Null texts have no words."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = as_bytes(pc.binary_join_element_wise(empty, texts, space))
        self._data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = self._data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.edges = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.edges)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        return as_strings(
            self._data[self._data != _SPACE], counts_to_offsets(self._lengths)
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = (
            self._lengths
            if prefix_bytes is None
            else np.minimum(self._lengths, prefix_bytes)
        )
        hashes = self._hash_eight_bytes(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        chunk_hashes = self._hash_eight_bytes(
            self._starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def _hash_eight_bytes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        sliding_windows = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        chunks = (
            sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
