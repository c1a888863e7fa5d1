"""Apply the valid rules from a rule table in a single scan of annotated texts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from factmill.annotation.imported import require_annotations
from factmill.dictionaries.matching import EntryMatcher
from factmill.functions.arrays import each
from factmill.functions.quoting import identifier, literal, struct
from factmill.plans.sizing import SizeLimit
from factmill.plans.workspace import checkpoint
from factmill.rules.validation import TEXT_COLUMN, build_annotation_extractor
from factmill.sources.xml_dictionaries import load_entries

_LOG = logging.getLogger(__name__)

# Rules are compiled into query plan expressions, so they must be few enough to collect to the driver.
_RULE_LIMIT = SizeLimit(rows=100_000, bytes=64 * 2**20)
RULES_PER_SCAN = 32


@dataclass(frozen=True)
class Rule:
    """A validated extractor call with its argument values and result column names."""

    rule_id: int
    extractor: str
    values: list[str]
    columns: list[str]


@dataclass(frozen=True)
class RuleDictionaries:
    """The entry lists loaded for a set of dictionary rules.

    A single-entry list acts as a constant label for every text; ``labels`` maps rule IDs to these labels. The lists of
    the ``searched`` rules are combined into one dictionary in ``matcher``.
    """

    labels: dict[int, str]
    searched: list[Rule]
    matcher: EntryMatcher | None


def collect_valid_rules(report_df: DataFrame) -> list[Rule]:
    """Collect the rules with status 'ok' from a ``validate_rules`` report, sorted by ID. Log and skip the rest."""
    report_table = _RULE_LIMIT.fetch(report_df)
    if report_table is None:
        raise ValueError(
            f"One run takes at most {_RULE_LIMIT.rows} rules; split the rule table."
        )
    valid_rules = []
    for row in report_table.sort_by("rule_id").to_pylist():
        if row["status"] != "ok":
            _LOG.info("Skipping rule %(rule_id)s (%(status)s): %(message)s", row)
            continue
        values = [arg and arg["val"] for arg in row["args"]]
        valid_rules.append(
            Rule(
                row["rule_id"],
                row["extractor"],
                values,
                row["result_columns"].split(","),
            )
        )
    if num_skipped := report_table.num_rows - len(valid_rules):
        _LOG.warning(
            "%d of %d rules are invalid and skipped; the report tells why.",
            num_skipped,
            report_table.num_rows,
        )
    return valid_rules


def load_lists(rules: Sequence[Rule], xml_files: DataFrame) -> RuleDictionaries:
    """Load the entry lists referenced by the dictionary rules in ``rules``."""
    if not (rules := [rule for rule in rules if rule.extractor == "dictionary"]):
        return RuleDictionaries({}, [], None)
    call_structs = (
        struct(
            rule_id=f"{rule.rule_id}L",
            type=literal(rule.values[0].upper()),
            file=literal(rule.values[1]),
        )
        for rule in rules
    )
    rule_ids_sql = f"filter(array({', '.join(call_structs)}), call -> call.type = entity AND call.file = file_name).rule_id"
    used_files_df = xml_files.filter(
        F.col("file_name").isin([rule.values[1] for rule in rules])
    )
    rule_entries_df = load_entries(used_files_df).selectExpr(
        f"explode({rule_ids_sql}) AS rule_id", "entry"
    )

    # Detect single-entry lists with an Observation while checkpointing, which saves a pass and a shuffle.
    observation = Observation()
    entry_cols = (
        F.when(F.col("rule_id") == rule.rule_id, F.col("entry")) for rule in rules
    )
    single_entries = F.array(
        *(F.when(F.count(entry) == 1, F.min(entry)) for entry in entry_cols)
    )
    entries_df = checkpoint(
        rule_entries_df.observe(observation, single_entries.alias("only_entries"))
    )
    labels = {
        rule.rule_id: entry
        for rule, entry in zip(rules, observation.get["only_entries"])
        if entry is not None
    }
    searched_rules = [rule for rule in rules if rule.rule_id not in labels]
    matcher = (
        EntryMatcher(entries_df.filter(~F.col("rule_id").isin(list(labels))))
        if searched_rules
        else None
    )
    return RuleDictionaries(labels, searched_rules, matcher)


def find_matches(
    texts: DataFrame,
    keep_cols: Sequence[str],
    rules: Sequence[Rule],
    xml_files: DataFrame,
) -> DataFrame:
    """Apply the rules and return rows of ``input`` (a struct of ``keep_cols``), ``rule_id`` and ``matches``.

    Each match is an array of result values, and a rule's matches for one text may span several rows. Null texts
    produce no matches.
    """
    matches_df = matches_by_text(texts, keep_cols, rules, load_lists(rules, xml_files))
    # Exploding a bare column makes Spark infer a non-empty filter, which would evaluate the rules twice.
    return matches_df.select("input", F.inline(F.array_compact("found")))


def matches_by_text(
    texts: DataFrame,
    keep_cols: Sequence[str],
    rules: Sequence[Rule],
    lists: RuleDictionaries,
) -> DataFrame:
    """Like :func:`find_matches`, but return one row per text, with ``found`` as an array of (``rule_id``, ``matches``).

    ``rules`` must contain either all of ``lists.searched`` or none of them. Only join-based dictionary matching
    requires a second scan of the texts, and it produces separate rows.
    """
    require_annotations(texts)
    texts = texts.select(
        F.struct(*map(identifier, keep_cols)).alias("input"), TEXT_COLUMN, "sentences"
    )
    texts = texts.dropna(subset=TEXT_COLUMN)
    annotation_rules = [rule for rule in rules if rule not in lists.searched]
    annotation_matches_df = _annotation_matches(texts, annotation_rules, lists.labels)
    non_empty_df = annotation_matches_df.filter("size(found) > 0").select(
        "input", "found"
    )
    if len(annotation_rules) == len(rules):
        return non_empty_df
    if lists.matcher.joins:
        dictionary_matches_df = _dictionary_matches(
            texts.drop("sentences"), lists.matcher
        ).selectExpr("input", "listed AS found")
        return (
            non_empty_df.union(dictionary_matches_df)
            if annotation_rules
            else dictionary_matches_df
        )
    combined_df = _dictionary_matches(annotation_matches_df, lists.matcher, outer=True)
    return combined_df.filter("size(found) > 0 OR size(listed) > 0").selectExpr(
        "input", "concat(found, listed) AS found"
    )


def _annotation_matches(
    texts: DataFrame, rules: Sequence[Rule], labels: dict[int, str]
) -> DataFrame:
    """Return every text with its annotations replaced by a ``found`` column of rule matches."""
    # A placeholder with no matches sets the array's element type, even when there are no rules.
    rule_structs = [
        struct(rule_id="0L", matches="CAST(array() AS array<array<string>>)")
    ]
    for rule in rules:
        if rule.rule_id in labels:
            matches_sql = f"array(array({literal(labels[rule.rule_id])}))"
        else:
            values_sql = ", ".join(f"m._{i}" for i in range(len(rule.columns)))
            extractor = build_annotation_extractor(rule.extractor, rule.values)
            matches_sql = each(
                extractor.matches(TEXT_COLUMN, "sentences"), f"m -> array({values_sql})"
            )
        rule_structs.append(struct(rule_id=f"{rule.rule_id}L", matches=matches_sql))
    non_empty_sql = (
        f"filter(array({', '.join(rule_structs)}), one -> size(one.matches) > 0)"
    )
    # The generator blocks predicate pushdown, which would otherwise evaluate the rules twice.
    return texts.selectExpr(
        "input", TEXT_COLUMN, f"explode(array({non_empty_sql})) AS found"
    )


def _dictionary_matches(
    texts: DataFrame, matcher: EntryMatcher, outer: bool = False
) -> DataFrame:
    """Add the dictionary entries found in each text as ``listed``, an array of (``rule_id``, ``matches``)."""
    matches_sql = each(
        "listed",
        f"one -> {struct(rule_id='one.rule_id', matches='array(array(one.entry))')}",
    )
    return matcher.match_in_groups(texts, TEXT_COLUMN, "listed", outer).withColumn(
        "listed", F.expr(matches_sql)
    )
