"""Static rANS (range asymmetric numeral systems) entropy coder for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). The tokens of a block
are distributed round-robin over interleaved coders (lanes), which have 64-bit states and share one stream of 32-bit
words. Blocks share only the frequency table, so each step is vectorized across all lanes of all blocks.
"""

import zlib
from typing import NamedTuple

import numpy as np

from factmill.llm.words import counts_to_offsets

LANES = 32
BLOCK_TOKENS = 2**15

# States are in [2 ** 31, 2 ** 63), so they fit in a signed 64-bit integer.
_STATE_LOWER_BOUND = 2**31

# Metadata needed to decode a block independently: token and word counts, a checksum, and the initial decoder states.
CHECKPOINT_DTYPE = np.dtype(
    [
        ("n_tokens", "<u4"),
        ("n_words", "<u4"),
        ("crc32", "<u4"),
        ("states", "<i8", LANES),
    ]
)


class CorruptBlockError(ValueError):
    """Raised when stored data fails checksum validation."""


class FrequencyTable(NamedTuple):
    """Sorted distinct token ids and their normalized frequencies, which are positive and sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> "FrequencyTable":
        """Build a frequency table from a non-empty array of token ids."""
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        total = 2 ** (len(ids).bit_length() + 5)
        frequencies = counts[ids] * (total - len(ids)) // len(tokens) + 1
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(ids, frequencies)

    @property
    def precision(self) -> int:
        """The number of bits used to quantize probabilities."""
        return int(self.frequencies.sum()).bit_length() - 1


def _block_checksums(tokens: np.ndarray, counts: np.ndarray) -> list[int]:
    return [
        zlib.crc32(block)
        for block in np.split(tokens.astype("<u4", copy=False), np.cumsum(counts[:-1]))
    ]


def encode(tokens: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``tokens`` and return one checkpoint per block and the encoded words, concatenated in block order."""
    counts = np.diff(np.arange(0, len(tokens), BLOCK_TOKENS), append=len(tokens))
    n_steps = -(-counts[0] // LANES)
    precision = table.precision
    # Pad the last block with a symbol of probability 1, which leaves the coder state unchanged.
    pad_symbol = table.ids[-1] + 1
    freqs = np.full(pad_symbol + 1, 2**precision)
    cum_freqs = np.zeros(pad_symbol + 1, np.int64)
    freqs[table.ids], cum_freqs[table.ids] = (
        table.frequencies,
        counts_to_offsets(table.frequencies)[:-1],
    )
    symbols = np.full((len(counts), n_steps, LANES), pad_symbol, np.uint32)
    symbols.reshape(-1)[: len(tokens)] = tokens

    states = np.full((len(counts), LANES), _STATE_LOWER_BOUND)
    words = np.empty(symbols.shape, "<u4")
    emitted = np.empty(symbols.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        symbol_freq = freqs[symbol]
        emitted[:, step] = needs_renorm = states >> (63 - precision) >= symbol_freq
        words[:, step] = states
        quotient, remainder = np.divmod(states >> (32 * needs_renorm), symbol_freq)
        states = (quotient << precision) + remainder + cum_freqs[symbol]

    checkpoints = np.empty(len(counts), CHECKPOINT_DTYPE)
    checkpoints["n_tokens"], checkpoints["n_words"] = counts, emitted.sum(axis=(1, 2))
    checkpoints["crc32"], checkpoints["states"] = (
        _block_checksums(tokens, counts),
        states,
    )
    return checkpoints, words[emitted]


def decode(
    checkpoints: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode consecutive blocks into token ids. Raises :class:`CorruptBlockError` on a checksum mismatch."""
    counts = checkpoints["n_tokens"].astype(np.int64)
    precision = table.precision
    freqs = table.frequencies.astype(np.int64)
    cum_freqs = counts_to_offsets(table.frequencies)
    slot_to_symbol = np.repeat(
        np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), freqs
    )
    words = np.append(words, np.uint32(0))
    last_read = counts_to_offsets(checkpoints["n_words"])[:-1, None] - 1

    states = checkpoints["states"].astype(np.int64)
    symbols = np.empty(
        (len(counts), -(-counts[0] // LANES), LANES), slot_to_symbol.dtype
    )
    for step in range(symbols.shape[1]):
        slot = states & (2**precision - 1)
        symbols[:, step] = symbol = slot_to_symbol[slot].astype(np.intp)
        states = freqs[symbol] * (states >> precision) + slot - cum_freqs[symbol]
        needs_renorm = states < _STATE_LOWER_BOUND
        last_read = last_read[:, -1:] + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, (states << 32) | words.take(last_read, mode="clip"), states
        )

    tokens = table.ids.astype("<u4")[symbols.reshape(-1)[: counts.sum()]]
    if _block_checksums(tokens, counts) != checkpoints["crc32"].tolist():
        raise CorruptBlockError(
            "A block of token ids does not agree with its checksum."
        )
    return tokens
