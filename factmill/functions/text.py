"""Sentence splitting and tokenization with code point offsets.

Both patterns consume leading whitespace, so matches are contiguous and offsets are cumulative sums of their lengths.
Repeated groups are possessive, which keeps matching linear and avoids stack overflows on text of any length.
"""

from factmill.functions.arrays import between, each, let, scan
from factmill.functions.quoting import Sql, literal, struct

WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"

_WORD_CHARS = r"[\p{L}\p{M}\p{N}_]+"
_LINK = rf"https?://{NON_WHITESPACE}*"
_WORD = rf"[@#]?{_WORD_CHARS}(?:(?:-|(?<=[0-9])[.,:](?=[0-9])){_WORD_CHARS})*+"
_TOKEN = literal(rf"\G{WHITESPACE}*({_LINK}|{_WORD}|{NON_WHITESPACE})")
_ABBREVIATION = rf"\p{{Lu}}\p{{L}}{{0,3}}\.(?={WHITESPACE}+\p{{L}})"
_ELISION_PREFIX = r"(?:\p{L}['’](?=\p{L}{3}))?"
_NAME_TOKEN = literal(
    rf"\G{WHITESPACE}*({_LINK}|{_ABBREVIATION}|{_ELISION_PREFIX}{_WORD}|{NON_WHITESPACE})"
)
_SYMBOL = literal(r"\A(?:https?://|#.|[\p{So}\p{Sk}\p{Cf}\p{M}\p{Pi}\p{Pf}\x22])")
_SENTENCE = literal(
    rf"\G{WHITESPACE}*+(?!\z)(?:[^.!?\n]+|[.!?](?!{WHITESPACE}))*+[.!?]?"
)
_LEADING_WHITESPACE = literal(rf"\A{WHITESPACE}*")
_UP_TO_LAST_NON_WHITESPACE = literal(rf"(?s)\A.*{NON_WHITESPACE}")

_CHUNK_SIZE = 256


def sentence_segments(text: Sql) -> Sql:
    """Split text before line feeds and after ``. ! ?`` followed by whitespace. No segment is blank."""
    return f"regexp_extract_all({text}, {_SENTENCE}, 0)"


def tokenize(text: Sql, whole_names: bool = False) -> Sql:
    """Split text into tokens. URLs, @handles, #tags, hyphenated words and numbers are kept as single tokens.

    With ``whole_names``, so are names like O'Neil and, before another word, abbreviations like Dr. This is only useful
    if the text is a single sentence from a splitter that does not split at every period.
    """
    return f"regexp_extract_all({text}, {_NAME_TOKEN if whole_names else _TOKEN}, 1)"


def tokenize_with_whitespace(text: Sql, whole_names: bool = False) -> Sql:
    """Like :func:`tokenize`, but keep each token's leading whitespace."""
    return f"regexp_extract_all({text}, {_NAME_TOKEN if whole_names else _TOKEN}, 0)"


def is_symbol(word: Sql) -> Sql:
    """Check whether a token has no syntactic role: a URL, a #tag, an emoji or a quotation mark."""
    return f"{word} RLIKE {_SYMBOL}"


def segment_offsets(segments: Sql, start: Sql = "0") -> Sql:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return scan(segments, start, "{state} + length(item)")


def token_boundaries(segment: Sql, start: Sql, whole_names: bool = False) -> Sql:
    """Return token boundaries for a segment at offset ``start``: element ``i + 1`` is the end offset of token ``i``."""
    return segment_offsets(tokenize_with_whitespace(segment, whole_names), start)


def split_sentences(text: Sql) -> Sql:
    """Split text into trimmed sentences: ``sentence_idx``, ``begin_char``, ``end_char`` and ``sentence``."""
    trimmed_sentence = let(
        kept=f"regexp_extract(piece, {_UP_TO_LAST_NON_WHITESPACE}, 0)",
        margin=f"length(regexp_extract(kept, {_LEADING_WHITESPACE}, 0))",
        then=struct(
            sentence_idx="k",
            begin_char="starts[k] + margin",
            end_char="starts[k] + length(kept)",
            sentence="substring(kept, margin + 1)",
        ),
    )
    return let(
        pieces=sentence_segments(text),
        starts=segment_offsets("pieces"),
        then=each("pieces", f"(piece, k) -> {trimmed_sentence}"),
    )


def starts_with_digit(word: Sql) -> Sql:
    """Check whether a word starts with an ASCII digit."""
    return f"({word} >= '0' AND {word} < ':')"


def slice_text(text: Sql, begin: Sql, end: Sql) -> Sql:
    """Return the substring between two offsets, clamped to the bounds of the text."""
    return f"substring({text}, greatest({begin}, 0) + 1, {end} - greatest({begin}, 0))"


def chunks(text: Sql) -> Sql:
    """Split text into fixed-size chunks for repeated :func:`slice_chunks`; :func:`slice_text` scans from the start."""
    return f"regexp_extract_all({text}, {literal(f'(?s).{{0,{_CHUNK_SIZE}}}')}, 0)"


def slice_chunks(text_chunks: Sql, begin: Sql, end: Sql) -> Sql:
    """Like :func:`slice_text`, but on the output of :func:`chunks`, so the cost does not depend on the offsets."""
    covering_chunks = between(
        text_chunks,
        "_chunk",
        f"greatest(_chunk, least(int(_end DIV {_CHUNK_SIZE}), size({text_chunks}) - 1))",
    )
    return let(
        _begin=f"greatest({begin}, 0)",
        _end=end,
        _chunk=f"least(int(_begin DIV {_CHUNK_SIZE}), size({text_chunks}) - 1)",
        then=f"substring(array_join({covering_chunks}, ''), _begin - _chunk * {_CHUNK_SIZE} + 1, _end - _begin)",
    )
