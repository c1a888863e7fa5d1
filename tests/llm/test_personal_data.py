"""Test PII sanitization against a Python reference based on regexes and counting. All personal data is synthetic."""

import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
import regex

from factmill.llm import queries
from factmill.llm.personal_data import sanitize
from tests.llm.corpus import documents
from tests.support import assert_same_rows


def _extract_digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def _is_card_number(found):
    digits = _extract_digits(found)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


_REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
]
_PII_TYPES = "email", "ip", "card", "phone", "term"


def _compute_expected_reports(texts):
    term_doc_counts = Counter()
    entity_doc_counts = Counter()
    cooccurrence_docs = defaultdict(set)
    spans_by_doc = {}
    for doc_id, text in texts.items():
        mentions = [
            (
                match.start(),
                type_index,
                match.end(),
                re.sub("[ ()-]", "", match[0]).lower(),
            )
            for type_index, (pattern, is_valid) in enumerate(_REFERENCE_RULES)
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        terms = [
            (match.start(), 4, match.end(), match[0].lower())
            for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
        ]
        term_doc_counts.update({term[3] for term in terms})
        entity_doc_counts.update({mention[3] for mention in mentions})
        for term, mention in itertools.product(terms, mentions):
            cooccurrence_docs[term[3], mention[3]].add(doc_id)
        terms = [
            term
            for term in terms
            if not any(m[0] <= term[0] and term[2] <= m[2] for m in mentions)
        ]
        spans_by_doc[doc_id] = mentions, terms
    identifying_terms = set()
    for (term, entity), doc_ids in cooccurrence_docs.items():
        prior = entity_doc_counts[entity] / len(texts)
        if (
            math.log(
                (len(doc_ids) + prior / 2) / (term_doc_counts[term] + 1 / 2) / prior,
                1 / prior,
            )
            >= 0.9
        ):
            identifying_terms.add(term)
    for doc_id, (mentions, terms) in spans_by_doc.items():
        mention_spans, all_spans = (
            ",".join(
                f"{_PII_TYPES[type_index]}:{start}:{end}"
                for start, type_index, end, _ in sorted(spans)
            )
            for spans in (
                mentions,
                mentions + [term for term in terms if term[3] in identifying_terms],
            )
        )
        counts = (
            sum(mention[1] == type_index for mention in mentions)
            for type_index in range(4)
        )
        yield doc_id, *counts, hashlib.sha256(
            mention_spans.encode()
        ).hexdigest(), all_spans


def test_spans_match_reference_on_edge_case_rows(spark, tmp_path):
    fragments = [
        "ana",
        "@",
        "@x.y",
        ".",
        "_",
        "-",
        " ",
        "+",
        "+4",
        "(",
        "1.2.",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "😀é",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)] + [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4@x.y",
        "1.2.3.4.5",
    ]
    documents(spark, [*texts, (0, texts[0]), (None, "a@b.c")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = list(
        _compute_expected_reports(
            {doc_id: text or "" for doc_id, text in enumerate(texts)}
        )
    )
    assert all(any(row[column] for row in expected) for column in range(1, 5))
    assert_same_rows(queries.personal_data_spans(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("everywhere", [False, True])
def test_identifying_terms_are_generalized_if_safe_and_redacted_otherwise(
    spark, everywhere
):
    pii_texts = [
        f"Note {i}: the Oboist Quillfeather of 94110 is Ana@example.org"
        for i in range(9)
    ]
    other_texts = [f"Note {i}: the drummer of 94{i:03} is away" for i in range(100)] + [
        "Ask Quillfeather.",
        None,
    ]
    taxonomy = [
        ("oboist", "musician"),
        ("drummer", "musician"),
        ("quillfeather", "the Quillfeathers"),
        (None, None),
    ]
    sanitized_df = sanitize(
        documents(spark, pii_texts + other_texts),
        taxonomy=spark.createDataFrame(taxonomy, "term string, broader string"),
        everywhere=everywhere,
    )
    other_texts[-2] = "Ask [REMOVED]." if everywhere else other_texts[-2]
    expected = [
        f"Note {i}: the musician [REMOVED] of 94*** is [EMAIL]" for i in range(9)
    ] + other_texts
    assert_same_rows(sanitized_df.select("doc_id", "text"), enumerate(expected))


_NOTES = [f"Note {i}: ask who is away" for i in range(200)]


@pytest.mark.parametrize("copies", [1, 3])
def test_protects_identifier_that_appears_in_one_distinct_text(spark, copies):
    sanitized_df = sanitize(
        documents(spark, ["Quillfeather is ana@example.org"] * copies + _NOTES)
    )
    assert_same_rows(
        sanitized_df.select("doc_id", "text"),
        enumerate(["[REMOVED] is [EMAIL]"] * copies + _NOTES),
    )


def test_redacts_identifying_term_at_any_distance_from_identifier(spark):
    def build_texts(name, email):
        return [
            f"{name}: {'ask who is away. ' * n_repeats}{email}"
            for n_repeats in (1, 10, 100, 1000)
        ] + _NOTES

    sanitized_df = sanitize(
        documents(spark, build_texts("Quillfeather", "ana@example.org"))
    )
    assert_same_rows(
        sanitized_df.select("doc_id", "text"),
        enumerate(build_texts("[REMOVED]", "[EMAIL]")),
    )


def test_query_reports_identifying_term_in_text_without_identifiers(spark, tmp_path):
    texts = [
        "Ask Quillfeather.",
        *_NOTES,
        *(f"Note {i}: Quillfeather is ana@example.org" for i in range(9)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.personal_data_spans(spark, str(tmp_path)).filter("n_email = 0")
    assert_same_rows(
        report_df.select("doc_id", "spans"),
        enumerate(["term:4:16"] + [""] * len(_NOTES)),
    )


def test_handles_very_long_texts_overlapping_spans_and_empty_input(spark):
    non_pii_texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "1 " * 100_000,
        "+1" + "(" * 200_000,
    ]
    texts = [
        *non_pii_texts,
        "".join(f"é p{i}@example.org " for i in range(10_000)),
        "a@" + "b." * 100_000,
        "at 1.2.3.4@x.y!",
    ]
    expected = [*non_pii_texts, "é [EMAIL] " * 10_000, "[EMAIL].", "at [EMAIL]!"]
    assert_same_rows(
        sanitize(documents(spark, texts)).select("doc_id", "text"), enumerate(expected)
    )
    assert sanitize(documents(spark, [])).isEmpty()


def test_term_entity_cooccurrence_across_overlapping_documents(spark, tmp_path):
    rng = random.Random(2)
    person_ids_per_doc = [rng.sample(range(40), rng.randint(0, 4)) for _ in range(150)]
    texts = [
        " ".join(f"u@{i}x.org " + f"name{i}" * (rng.random() < 0.6) for i in person_ids)
        for person_ids in person_ids_per_doc
    ]
    texts += [f"name{rng.randrange(40)}" for _ in range(40)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = list(_compute_expected_reports(dict(enumerate(texts))))
    assert 0 < sum("term" in row[-1] for row in expected[150:]) < 40
    assert_same_rows(queries.personal_data_spans(spark, str(tmp_path)), expected)


def test_large_contact_list_avoids_cross_product_and_keeps_unrelated_terms(spark):
    def build_texts(make_name, make_email):
        contact_list = "Drizzle " + " ".join(
            f"{make_name(i)} {make_email(i)}" for i in range(20_000)
        )
        return [
            contact_list,
            *(f"Ask {make_name(i)} at {make_email(i)}" for i in range(20_000)),
            *["Drizzle today"] * 3,
        ]

    start_time = time.perf_counter()
    sanitized_df = sanitize(
        documents(spark, build_texts("Surname{}".format, "p{}@example.org".format))
    )
    assert_same_rows(
        sanitized_df.select("doc_id", "text"),
        enumerate(build_texts(lambda i: "[REMOVED]", lambda i: "[EMAIL]")),
    )
    # Enumerating all 800 million (term, email) pairs in the contact list would take many minutes.
    assert time.perf_counter() - start_time < 150
