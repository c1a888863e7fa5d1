"""Redact personally identifiable information (PII) from text, along with terms that could re-identify it.

Identifiers are detected by rules, and each distinct one is a protected entity. Following Sanchez and Batet, "C-sanitized:
a privacy model for document redaction and sanitization" (2016), a term discloses the fraction ``PMI(entity; term) /
IC(entity)`` of an entity's information, with all probabilities estimated from corpus-wide document frequencies. This
disclosure score approaches 1 for a term that never occurs without the entity. All processing runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.functions.arrays import let, scan
from factmill.functions.quoting import Sql, literal
from factmill.llm.spans import Rule, sort_spans, replace_spans
from factmill.llm.tables import deduplicate_by_id, semi_join, prepare_join_side
from factmill.plans.skew import skew_join, salted_join
from factmill.plans.workspace import written

_IPV4_OCTET_CHECK = "forall(split(found, '[.]'), part -> double(part) <= 255)"
_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN_CHECK = let(
    digits=f"transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2))",
    then="aggregate(digits, 0, (total, digit) -> total + if(digit > 9, digit - 9, digit)) % 10 = 0",
)

# Possessive quantifiers and matching only at the start of a run avoid backtracking and stack overflows on long runs.
IDENTIFIER_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        keyword="@",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _IPV4_OCTET_CHECK),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"if(length({_DIGITS}) BETWEEN 12 AND 19, {_LUHN_CHECK}, FALSE)",
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
        keyword="+",
    ),
)

TERM_RULE = Rule("term", r"[\p{L}\p{M}\p{N}]+")


@dataclass(frozen=True)
class DisclosureLimits:
    """Settings that determine when a term discloses an entity.

    A term and an entity co-occur in every document that contains both, at any distance. A term is unsafe if its
    disclosure score reaches ``threshold`` for any entity, however rare. To discount chance co-occurrences, each term
    gets ``smoothing`` additional pseudo-documents, which mention the entity at the corpus-wide rate.
    """

    threshold: float = 0.9
    smoothing: float = 0.5

    def share(self, joint_count: Column, term_count: Column, prior: Column) -> Column:
        """Compute the disclosure score from the joint and term document counts and the entity's prior probability."""
        posterior = (joint_count + self.smoothing * prior) / (
            term_count + self.smoothing
        )
        return F.try_divide(F.log(posterior) - F.log(prior), -F.log(prior))


def _distinct_terms(texts: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and ``term``. Both joint and marginal counts are derived from these rows."""
    tokens = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_RULE.pattern), 0))
    return texts.select(
        "doc_id",
        F.explode(F.array_distinct(F.transform(tokens, F.lower))).alias("term"),
    )


def _count_entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and ``entity``, with the entity's document frequency as ``count``.

    Entities mentioned in exactly the same documents have identical co-occurrence counts with every term, so they are
    merged. This avoids a cross product of names and addresses for a document that lists many of them.
    """
    mentions = pii_docs.select(
        "doc_id", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )
    counts = mentions.groupBy("entity").agg(
        F.expr("count(*) AS count"), F.expr("bit_xor(xxhash64(doc_id)) AS docs")
    )
    return (
        skew_join(mentions, counts, ["entity"])
        .selectExpr("doc_id", "docs AS entity", "count")
        .distinct()
    )


def _build_vocabulary(texts: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Return each corpus ``term`` with its document frequency (``uses``) and its ``broader`` term."""
    counts = _distinct_terms(texts).groupBy("term").agg(F.count("*").alias("uses"))
    # Generalise numbers such as postal codes or years by masking all but the first two digits.
    masked_number = F.when(
        F.col("term").rlike(r"\A[0-9]{3,}\z"),
        F.expr("rpad(left(term, 2), length(term), '*')"),
    )
    if taxonomy is None:
        return counts.withColumn("broader", masked_number)
    broader_lookup = taxonomy.groupBy(F.lower("term").alias("term")).agg(
        F.min(F.lower("broader")).alias("broader")
    )
    return counts.join(broader_lookup, "term", "left").withColumn(
        "broader", F.coalesce("broader", masked_number)
    )


def _group_by_entity_set(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entity set hash (``company``) and size (``crowd``) per ``doc_id``, and the members of each set."""
    set_hash = F.expr("bit_xor(xxhash64(entity)) AS company")
    set_size = F.expr("count(*) AS crowd")
    entity_sets = prepare_join_side(
        written(entities.groupBy("doc_id").agg(set_hash, set_size))
    )
    return entity_sets, written(
        skew_join(entities, entity_sets, ["doc_id"])
        .select("company", "entity", "count")
        .distinct()
    )


def _find_disclosing_terms(
    terms: DataFrame, members: DataFrame, prior: Column, limits: DisclosureLimits
) -> DataFrame:
    """Return the terms whose disclosure score reaches the threshold for some entity.

    ``terms`` (``term``, ``uses``, ``company``, ``crowd``) has one row per term and document.

    Within one entity set (``company``) a term co-occurs equally often with every member, so only the members' distinct
    document frequencies need scoring. That resolves most terms. Sets are expanded into members only for a term that
    occurs with several sets and could still reach the threshold. Its largest set is never expanded; a membership lookup
    is used instead. This avoids a cross product for a directory of thousands of names and addresses, without missing
    any disclosure.
    """

    def disclosure_score(joint_count: Column | str) -> Column:
        return limits.share(F.least(joint_count, "count"), F.col("uses"), prior)

    term_cols = ["term", "uses"]
    cooccurrences = terms.groupBy(*term_cols, "company", "crowd").agg(
        F.count("*").alias("here")
    )
    cooccurrences = skew_join(
        cooccurrences,
        cooccurrences.groupBy("term").agg(F.sum("here").alias("anywhere")),
        ["term"],
    )
    entity_counts = prepare_join_side(members.select("company", "count").distinct())
    candidates = skew_join(cooccurrences, entity_counts, ["company"]).filter(
        disclosure_score("anywhere") >= limits.threshold
    )
    candidates = written(
        candidates.groupBy(*term_cols, "company", "crowd", "here").agg(
            F.max(disclosure_score("here")).alias("share")
        )
    )
    largest_set = F.max(F.struct("crowd", "company", "here")).alias("last")
    lower_bounds = written(
        candidates.groupBy("term").agg(F.max("share").alias("disclosure"), largest_set)
    )

    unresolved = lower_bounds.filter(F.col("disclosure") < limits.threshold).drop(
        "disclosure"
    )
    smaller_sets = skew_join(candidates, unresolved, ["term"]).filter(
        "company != last.company"
    )
    pairs = salted_join(
        smaller_sets.select(*term_cols, "last", "company", "here"), members, ["company"]
    )
    pairs = pairs.groupBy(*term_cols, "last", "entity", "count").agg(
        F.sum("here").alias("elsewhere")
    )
    membership = members.selectExpr("company", "entity", "TRUE AS is_member")
    pairs = skew_join(
        pairs.withColumn("company", F.col("last.company")),
        membership,
        ["company", "entity"],
        "left",
    )
    exact_scores = pairs.groupBy("term").agg(
        F.max(disclosure_score(F.expr("elsewhere + if(is_member, last.here, 0)")))
    )
    return (
        lower_bounds.select("term", "disclosure")
        .union(exact_scores)
        .filter(F.col("disclosure") >= limits.threshold)
    )


def _find_unsafe_terms(
    texts: DataFrame,
    pii_docs: DataFrame,
    taxonomy: DataFrame | None,
    limits: DisclosureLimits,
) -> DataFrame:
    """Return each unsafe ``term`` with a lower bound on its ``disclosure``, and its ``broader`` term if that is safe."""
    vocabulary, (entity_sets, members) = written(
        _build_vocabulary(texts, taxonomy)
    ), _group_by_entity_set(written(_count_entity_mentions(pii_docs)))
    terms = written(
        skew_join(
            skew_join(_distinct_terms(pii_docs), vocabulary, ["term"]),
            entity_sets,
            ["doc_id"],
        )
    )
    prior = F.try_divide("count", F.lit(texts.count()))

    # A broader term covers itself and all its narrower terms, so it is scored on the sums of their counts.
    broader_keys = (
        vocabulary.selectExpr("broader AS term").filter("term IS NOT NULL").distinct()
    )

    def map_to_broader(df: DataFrame) -> DataFrame:
        term_or_broader = F.explode(
            F.array_distinct(F.array_compact(F.array("term", "broader")))
        )
        return skew_join(df.withColumn("term", term_or_broader), broader_keys, ["term"])

    broader_counts = (
        map_to_broader(vocabulary).groupBy("term").agg(F.sum("uses").alias("uses"))
    )
    broader_terms = skew_join(
        map_to_broader(terms.drop("uses")), broader_counts, ["term"]
    )
    # Score the original and broader terms in a single pass.
    original_df, broader_df = (
        df.select(
            F.struct("term", F.lit(is_broad).alias("is_broad")).alias("term"),
            "uses",
            "company",
            "crowd",
        )
        for is_broad, df in ((False, terms), (True, broader_terms))
    )
    unsafe_terms = written(
        _find_disclosing_terms(
            original_df.union(broader_df), members, prior, limits
        ).select("term.*", "disclosure")
    )
    unsafe_broader = unsafe_terms.filter("is_broad").selectExpr(
        "term AS broader", "TRUE AS too_narrow"
    )
    flagged = skew_join(
        unsafe_terms.filter("NOT is_broad").join(vocabulary, "term"),
        unsafe_broader,
        ["broader"],
        "left",
    )
    return written(
        flagged.selectExpr(
            "term", "disclosure", "if(too_narrow, NULL, broader) AS broader"
        )
    )


def _replacement_span(kind: Column, replacement: Column, disclosure: Column) -> Column:
    fields = {"kind": kind, "replacement": replacement, "disclosure": disclosure}
    return F.struct(
        "start", "end", *(value.alias(name) for name, value in fields.items())
    ).alias("span")


def _drop_covered_terms(spans: Sql) -> Sql:
    """Filter sorted spans to drop the terms that lie inside an identifier."""
    return let(
        ordered=spans,
        covered=scan("ordered", "0", "greatest({state}, item.end)"),
        then=f"filter(ordered, (one, k) -> one.kind != {literal(TERM_RULE.kind)} OR one.end > covered[k])",
    )


def sanitize(
    docs: DataFrame,
    rules: Sequence[Rule] = IDENTIFIER_RULES,
    limits: DisclosureLimits = DisclosureLimits(),
    taxonomy: DataFrame | None = None,
    everywhere: bool = True,
) -> DataFrame:
    """Redact ``docs`` (``doc_id``, ``text``), returning the replaced ``spans`` in text order and the redacted ``text``.

    An identifier is replaced by a placeholder for its kind, such as ``[EMAIL]``. An unsafe term is replaced by its
    broader term if that is safe, otherwise by ``[REMOVED]``; ``taxonomy`` (``term``, ``broader``) supplies broader terms
    for words. Unsafe terms are replaced in all documents or, if ``everywhere`` is false, only in those that mention an
    entity. Each span has its ``replacement`` and a lower bound on its ``disclosure``. A null text has no spans and stays
    null. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    # Normalise spaces, hyphens, parentheses and case so that variants of an identifier map to the same entity.
    rule_matches = (
        F.expr(
            rule.spans("text", entity="xxhash64(lower(translate(found, ' ()-', '')))")
        )
        for rule in rules
    )
    # The explode blocks predicate pushdown, which would scan each text a second time.
    mentions = F.explode(F.array(F.concat(*rule_matches))).alias("mentions")
    scanned = texts.select("*", mentions)
    pii_docs = written(scanned.filter("size(mentions) > 0"))
    unsafe_terms = prepare_join_side(
        _find_unsafe_terms(texts, pii_docs, taxonomy, limits)
    )

    # Offsets are far more expensive than distinct terms, so compute them only for documents with an unsafe term.
    target_docs = texts if everywhere else pii_docs
    affected_ids = written(
        skew_join(_distinct_terms(target_docs), unsafe_terms, ["term"])
        .select("doc_id")
        .distinct()
    )
    terms = semi_join(target_docs, affected_ids).select(
        "doc_id", F.inline(F.expr(TERM_RULE.spans("text", term="lower(found)")))
    )

    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    identifiers = pii_docs.select("doc_id", F.inline("mentions"))
    identifier_spans = identifiers.select(
        "doc_id", _replacement_span(F.col("kind"), placeholder, F.lit(1.0))
    )
    term_spans = skew_join(terms, unsafe_terms, ["term"]).select(
        "doc_id",
        _replacement_span(
            F.lit(TERM_RULE.kind),
            F.coalesce("broader", F.lit("[REMOVED]")),
            F.col("disclosure"),
        ),
    )
    spans = (
        identifier_spans.union(term_spans)
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    sorted_spans = sort_spans(
        "coalesce(spans, array())", [rule.kind for rule in (*rules, TERM_RULE)]
    )
    return (
        texts.join(spans, "doc_id", "left")
        .withColumn("spans", F.expr(_drop_covered_terms(sorted_spans)))
        .select(
            "doc_id",
            "spans",
            F.expr(replace_spans("text", "spans", "span.replacement")).alias("text"),
        )
    )
