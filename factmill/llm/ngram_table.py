"""Intern the n-grams of a batch of texts in an open-addressing hash table backed by NumPy arrays.

Per-n-gram values are computed once per slot and then gathered for each occurrence. Probing is vectorized across all
occurrences, so there is no Python object or loop iteration per occurrence.
"""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from factmill.llm.words import as_bytes

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE = 32
_EMPTY_SLOT = -1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def xxhash64(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash (seed 0) of each string. Hashing is vectorized for the common case of under 32 bytes."""
    data, offsets = as_bytes(strings)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=1
    )
    lengths = np.diff(offsets)
    positions = offsets[:-1].copy()
    hashes = lengths.astype(np.uint64) + _P5
    remaining = np.where(lengths < _STRIPE, lengths, 0)
    round_fns = {
        8: lambda state, lane: _rotate_left(
            state ^ (_rotate_left(lane * _P2, 31) * _P1), 27
        )
        * _P1
        + _P4,
        4: lambda state, lane: _rotate_left(
            state ^ ((lane & np.uint64(2**32 - 1)) * _P1), 23
        )
        * _P2
        + _P3,
        1: lambda state, lane: _rotate_left(
            state ^ ((lane & np.uint64(2**8 - 1)) * _P5), 11
        )
        * _P1,
    }
    for width, round_fn in round_fns.items():
        while len(active := np.flatnonzero(remaining >= width)):
            hashes[active] = round_fn(hashes[active], uint64_view[positions[active]])
            positions[active] += width
            remaining[active] -= width
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _P2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _P3
    hashes ^= hashes >> np.uint64(32)
    for k in np.flatnonzero(lengths >= _STRIPE):
        hashes[k] = xxhash.xxh64_intdigest(data[offsets[k] : offsets[k + 1]])
    return hashes


class NgramTable:
    """A linear-probing hash table with one slot per distinct value in ``ngrams``.

    ``slots`` maps each occurrence to its slot. For each slot, ``counts`` holds the number of occurrences and
    ``buckets`` holds the n-gram's CRC-32 modulo ``n_buckets``. An occurrence matches a slot only if its bytes equal
    those of the n-gram stored there, so hash collisions never merge distinct n-grams.
    """

    def __init__(
        self,
        ngrams: pa.Array,
        n_buckets: int,
        hash_fn: Callable[[pa.Array], np.ndarray] = xxhash64,
    ):
        capacity = 2 ** (3 * len(ngrams) // 2).bit_length()
        slot_hashes = np.zeros(capacity, np.uint64)
        slot_owners = np.full(capacity, _EMPTY_SLOT, np.int32)
        ngram_hashes = hash_fn(ngrams)
        pending = np.arange(len(ngrams), dtype=np.int32)
        self.slots = (ngram_hashes & np.uint64(capacity - 1)).astype(np.int64)
        while len(pending):
            probed_slots = self.slots[pending]
            is_free = slot_owners[probed_slots] == _EMPTY_SLOT
            # If several occurrences claim the same free slot, the last write wins.
            claimed_slots = probed_slots[is_free]
            slot_owners[claimed_slots] = pending[is_free]
            slot_hashes[claimed_slots] = ngram_hashes[slot_owners[claimed_slots]]
            is_match = slot_hashes[probed_slots] == ngram_hashes[pending]
            same_bytes = pc.equal(
                ngrams.take(pending[is_match]),
                ngrams.take(slot_owners[probed_slots[is_match]]),
            )
            is_match[is_match] = same_bytes.to_numpy(zero_copy_only=False)
            pending = pending[~is_match]
            self.slots[pending] = (self.slots[pending] + 1) & (capacity - 1)

        self.counts = np.bincount(self.slots, minlength=capacity)
        self.buckets = np.zeros(capacity, np.int32)
        self._used = np.flatnonzero(self.counts)
        self._n_buckets = n_buckets
        ngram_bytes = (
            ngrams.take(slot_owners[self._used])
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        self.buckets[self._used] = (
            np.fromiter(map(zlib.crc32, ngram_bytes), np.int64, len(ngram_bytes))
            % n_buckets
        )

    def bucket_counts(self) -> np.ndarray:
        """Return the number of occurrences in each bucket."""
        return np.bincount(
            self.buckets[self._used], self.counts[self._used], self._n_buckets
        ).astype(np.int64)

    def gather(self, bucket_values: np.ndarray) -> np.ndarray:
        """Look up the value of each occurrence's bucket in ``bucket_values``."""
        slot_values = np.zeros(len(self.buckets), bucket_values.dtype)
        slot_values[self._used] = bucket_values[self.buckets[self._used]]
        return slot_values[self.slots]
