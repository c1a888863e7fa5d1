"""Batch tokenization using the ``tokenizers`` library.

A byte-level BPE tokenizer pre-tokenizes text into words and encodes each independently, and most words repeat. Texts
are therefore split into pieces at guaranteed pre-tokenizer boundaries, and only pieces missing from a cache are
encoded. The ids are identical to those from encoding the full text. Other tokenizer types receive unsplit texts.
"""

import itertools
import json
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from factmill.llm.words import as_bytes, as_strings, counts_to_offsets

# _MARKS is ASCII punctuation, excluding characters commonly used in special tokens.
_BLANKS, _MARKS = b" \n", rb"""!"#$%&'()*+,-./:;=?@\^`{}~"""
_MAYBE_BLANK, _VISIBLE, _LETTER = range(3)

# When the cache exceeds this many pieces, evict the newer half, since frequent words tend to be cached early.
_REMEMBERED_PIECES = 600_000
_LONGEST_REMEMBERED = 32
_PIECES_PER_RUN, _RUNS_PER_CALL = 32, 64
_PIECE_CACHE_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.binary()})


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from the two bytes before a position to the class of the character ending there."""
    char_classes = np.full((256, 256), _VISIBLE, np.uint8)
    # U+3000 is the last whitespace character. Letters are classified only through Cyrillic, where Unicode versions agree.
    for char in map(chr, range(0x3001)):
        if char.isspace() or (char.isalpha() and char < "\u0500"):
            *leading, last = char.encode()
            char_classes[leading[-1] if leading else slice(None), last] = (
                _MAYBE_BLANK if char.isspace() else _LETTER
            )
    return char_classes


def _splits_into_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    has_simple_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & {*_BLANKS, *_MARKS}
        for token in definition["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and has_simple_added_tokens
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
    )


def _token_widths(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless tokens are guaranteed to cover the text exactly."""
    model = definition["model"]
    is_plain_bpe = "merges" in model and not (
        model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    )
    if not (
        _splits_into_words(definition)
        and is_plain_bpe
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    ):
        return None
    widths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    for added_token in definition["added_tokens"]:
        if (
            widths.setdefault(
                added_token["id"], width := len(added_token["content"].encode())
            )
            != width
        ):
            return None
    return np.bincount(list(widths), list(widths.values())).astype(np.int32)


class TextEncoder:
    """Encodes texts with a tokenizer loaded from its JSON ``definition``, appending ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int):
        self._widths = _token_widths(json.loads(definition))
        self._kinds = None if self._widths is None else _build_char_class_table()
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _PIECE_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null text is treated as empty."""
        data, text_offsets = as_bytes(texts)
        split_offsets = (
            text_offsets if self._kinds is None else self._cuts(data, text_offsets)
        )
        pieces = as_strings(data, split_offsets).dictionary_encode()
        ids, piece_offsets = as_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        token_offsets = piece_offsets[np.searchsorted(split_offsets, text_offsets)] // 4
        return (
            np.insert(ids.view(np.uint32), token_offsets[1:], self._end_id),
            np.diff(token_offsets) + 1,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into pieces.

        Split between texts, at the start of whitespace, between a letter and punctuation, and after a single newline.
        """
        min_class_by_byte = bytes(
            _VISIBLE if code in _BLANKS else _LETTER * (code in _MARKS)
            for code in range(256)
        )
        min_prev_class = np.frombuffer(
            data.tobytes().translate(min_class_by_byte), np.uint8
        )
        positions = np.flatnonzero(min_prev_class[2:-1] > 0) + 2
        positions = positions[
            self._kinds[data[positions - 2], data[positions - 1]]
            >= min_prev_class[positions]
        ]
        line_starts = positions[data[positions] == ord("\n")] + 1
        # Visible ASCII and the lead bytes of U+00C0 to U+07FF never start a whitespace character.
        is_visible = ((data[line_starts] > 0x20) & (data[line_starts] < 0x7F)) | (
            (data[line_starts] >= 0xC3) & (data[line_starts] <= 0xDF)
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[positions] = is_split[line_starts[is_visible]] = is_split[
            text_offsets
        ] = True
        return np.flatnonzero(is_split)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, encoding cache misses.

        The hash table is built on ``pieces``; the much larger cache is only scanned.
        """
        if len(self._known) > _REMEMBERED_PIECES:
            self._known = self._known[: _REMEMBERED_PIECES // 2]
        positions = pc.index_in(self._known["piece"], pieces)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_entries = self._ask_library(pieces.take(miss_indices))
        is_cacheable = pc.less_equal(
            pc.utf8_length(new_entries["piece"]), _LONGEST_REMEMBERED
        )
        self._known = pa.concat_tables([self._known, new_entries.filter(is_cacheable)])
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.concatenate((hit_indices, miss_indices))))

    def _ask_library(self, pieces: pa.Array) -> pa.Table:
        """Encode uncached pieces.

        Tokenizer overhead is mostly per string, so pieces are concatenated at guaranteed pre-tokenizer boundaries.
        """
        data, byte_offsets = as_bytes(pieces)
        if self._kinds is None:
            ids, token_offsets = self._encode_each(pieces)
        else:
            starts = byte_offsets[:-1]
            follows_visible = (
                self._kinds[data[np.maximum(starts - 2, 0)], data[starts - 1]]
                >= _VISIBLE
            )
            can_concat = follows_visible & np.isin(data[starts], list(_BLANKS))
            can_concat[::_PIECES_PER_RUN] = False
            ids, _ = self._encode_each(
                as_strings(data, np.append(starts[~can_concat], len(data)))
            )
            token_offsets = np.searchsorted(
                counts_to_offsets(self._widths[ids]), byte_offsets
            )
        return pa.table(
            [pieces, as_strings(ids, 4 * token_offsets, pa.binary())],
            _PIECE_CACHE_SCHEMA,
        )

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = array("I"), []
        for batch in itertools.batched(
            strings.to_numpy(zero_copy_only=False), _RUNS_PER_CALL
        ):
            for encoded in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoded.ids)
                counts.append(len(encoded))
        return np.asarray(ids), counts_to_offsets(counts)


@dataclass
class SharedEncoder:
    """Broadcastable wrapper that builds ``encoder`` once per worker and reuses it across tasks.

    This saves memory as well as time: each discarded tokenizer leaks its word cache in the worker process.
    """

    definition: str
    end_id: int

    @cached_property
    def encoder(self) -> TextEncoder:
        """This worker's encoder, built on first access."""
        return TextEncoder(self.definition, self.end_id)
