"""Recognize monetary amounts, percentages, dates and times that span up to three adjacent tokens."""

from factmill.functions.arrays import let, make_span, drop_overlapping_spans
from factmill.functions.quoting import Sql, fully_matches, is_in, literal
from factmill.functions.text import starts_with_digit

# Lowercase vocabulary for the span patterns.
_CURRENCY_SIGNS = "$ £ €".split()
_CURRENCY_NAMES = "dollars euros usd eur gbp".split()
_MAGNITUDE_WORDS = "thousand million billion".split()
_PERCENT_MARKS = "% percent".split()
_AM_PM_MARKERS = "am pm".split()
_NAMED_TIMES = "noon midnight".split()
_NAMED_DAYS = "monday tuesday wednesday thursday friday saturday sunday today yesterday tomorrow".split()
_MONTHS = "january february march april may june july august september october november december".split()

# Each pattern is an entity type followed by one predicate per word (w0, w1, w2). Longer patterns come first.
_IS_CLOCK_TIME = fully_matches("w0", "[0-9]{1,2}:[0-9]{2}")
_SPAN_PATTERNS = (
    (
        "MONEY",
        is_in("w0", _CURRENCY_SIGNS),
        starts_with_digit("w1"),
        is_in("w2", _MAGNITUDE_WORDS),
    ),
    (
        "MONEY",
        starts_with_digit("w0"),
        is_in("w1", _MAGNITUDE_WORDS),
        is_in("w2", _CURRENCY_NAMES),
    ),
    ("MONEY", is_in("w0", _CURRENCY_SIGNS), starts_with_digit("w1")),
    ("MONEY", starts_with_digit("w0"), is_in("w1", _CURRENCY_NAMES)),
    ("PERCENT", starts_with_digit("w0"), is_in("w1", _PERCENT_MARKS)),
    ("TIME", _IS_CLOCK_TIME, is_in("w1", _AM_PM_MARKERS)),
    ("DATE", is_in("w0", _MONTHS), fully_matches("w1", "[0-9]{1,2}")),
    ("TIME", _IS_CLOCK_TIME),
    ("TIME", is_in("w0", _NAMED_TIMES)),
    ("DATE", is_in("w0", _NAMED_DAYS)),
    ("DATE", fully_matches("w0", "[0-9]{4}-[0-9]{2}-[0-9]{2}")),
)
_SPAN_START_WORDS = _CURRENCY_SIGNS + _NAMED_TIMES + _NAMED_DAYS + _MONTHS


def numeric_spans(words: Sql) -> Sql:
    """Find a sentence's MONEY, PERCENT, TIME and DATE spans, using greedy left-to-right longest matching."""
    when_clauses = " ".join(
        f"WHEN {' AND '.join(predicates)} THEN {make_span('i', f'i + {len(predicates) - 1}', literal(entity))}"
        for entity, *predicates in _SPAN_PATTERNS
    )
    longest_match = let(
        **{f"w{k}": f"lower(get(words, i + {k}))" for k in range(3)},
        then=f"CASE {when_clauses} END",
    )
    can_start_span = (
        f"{starts_with_digit('word')} OR {is_in('lower(word)', _SPAN_START_WORDS)}"
    )
    candidate_spans = let(
        words=words,
        then=f"array_compact(transform(words, (word, i) -> if({can_start_span}, {longest_match}, NULL)))",
    )
    return drop_overlapping_spans(candidate_spans)
