"""Run all valid registered rules over annotated texts and write one output table per rule."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from factmill.annotation.store import DAY_COLUMN, STORE_COLUMNS, AnnotationStore
from factmill.functions.quoting import Sql, identifier
from factmill.operators.base import unique_column_names
from factmill.plans.concurrency import run_in_parallel
from factmill.plans.sizing import ensure_parallelism
from factmill.plans.workspace import scratch_steps, written
from factmill.rules.rule_set import (
    RULES_PER_SCAN,
    Rule,
    RuleDictionaries,
    load_lists,
    matches_by_text,
    collect_valid_rules,
)
from factmill.rules.validation import validate_rules
from factmill.sources.outputs import PartitionedTable, Table, overwrite_and_read

# Consecutive matches repeat their input columns. Zstandard compresses the repeats unless dictionary encoding hides them.
_REPEATED_ROWS_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}
# Approximate cost of a write relative to a read: Parquet reads are vectorized, but writes are row by row.
_READS_PER_WRITE = 8


@dataclass(frozen=True)
class RuleOutputs:
    """The outputs of a run: the validation ``report`` for all rules and a ``matches/rule_<id>`` table per valid rule.

    Each table has the ``inputs`` columns followed by the rule's result columns.
    """

    report: DataFrame
    inputs: StructType
    tables: dict[int, Table]

    def matches(self, rule_id: int) -> DataFrame:
        """Read the matches of one rule."""
        return self.tables[rule_id].read()

    def all_matches(self, *keep_cols: str) -> DataFrame:
        """Union the matches of all rules as ``rule_id``, the given input columns and a ``result_values`` array."""

        def to_common_schema(rule_id: int | None, df: DataFrame) -> DataFrame:
            values_col = F.array(
                *(
                    identifier(name)
                    for name in df.columns
                    if name not in self.inputs.names
                )
            )
            rule_id_col = F.lit(rule_id).cast("long").alias("rule_id")
            return df.select(
                rule_id_col,
                *keep_cols,
                values_col.cast("array<string>").alias("result_values"),
            )

        empty_df = to_common_schema(
            None, self.report.sparkSession.createDataFrame([], self.inputs).limit(0)
        )
        return reduce(
            DataFrame.union,
            (
                to_common_schema(rule_id, self.matches(rule_id))
                for rule_id in self.tables
            ),
            empty_df,
        )


def _outputs(
    report_df: DataFrame, input_schema: StructType, folder: str, table_factory: Callable
) -> tuple[list[Rule], RuleOutputs]:
    rules, tables = collect_valid_rules(report_df), {}
    for rule in rules:
        result_fields = [
            StructField(name, StringType())
            for name in unique_column_names(rule.columns, input_schema.names)
        ]
        path = f"{folder}/matches/rule_{rule.rule_id}"
        tables[rule.rule_id] = table_factory(
            report_df.sparkSession,
            path,
            schema=StructType([*input_schema, *result_fields]),
        )
        tables[rule.rule_id].write_options = _REPEATED_ROWS_WRITE_OPTIONS
    return rules, RuleOutputs(report_df, input_schema, tables)


def _has_rule_match(rule_id: int) -> Sql:
    return f"array_contains(found.rule_id, {rule_id}L)"


def _choose_selective_rules(counts: dict[int, int], total_rows: int) -> list[int]:
    """Choose the rules that save the most I/O by sharing a filtered copy instead of each scanning ``total_rows``."""
    ids_by_count = sorted(filter(counts.get, counts), key=counts.get)
    cumulative_sizes = accumulate(map(counts.get, ids_by_count))
    savings = [
        0,
        *(
            (n - 1) * total_rows - (n + _READS_PER_WRITE) * size
            for n, size in enumerate(cumulative_sizes, start=1)
        ),
    ]
    return ids_by_count[: savings.index(max(savings))]


def _materialize_matches_by_rule(
    found: DataFrame, rules: Sequence[Rule]
) -> dict[int, DataFrame]:
    """Materialize the matches and map each rule ID to a DataFrame that contains all of that rule's matches.

    Rules without matches get an empty DataFrame. Selective rules share a filtered copy, so they avoid scanning rows
    matched only by broad rules.
    """
    observation = Observation()
    count_cols = (F.count_if(F.expr(_has_rule_match(rule.rule_id))) for rule in rules)
    matches_df = written(
        found.observe(
            observation,
            F.count("*").alias("total"),
            F.array(*count_cols).alias("by_rule"),
        )
    )
    counts = {
        rule.rule_id: count for rule, count in zip(rules, observation.get["by_rule"])
    }
    dfs_by_rule = {
        rule_id: matches_df if count else matches_df.limit(0)
        for rule_id, count in counts.items()
    }
    if selective_ids := _choose_selective_rules(counts, observation.get["total"]):
        dfs_by_rule |= dict.fromkeys(
            selective_ids,
            written(
                matches_df.filter(" OR ".join(map(_has_rule_match, selective_ids)))
            ),
        )
    return dfs_by_rule


def _run_rule_batch(
    texts: DataFrame,
    rules: Sequence[Rule],
    lists: RuleDictionaries,
    outputs: RuleOutputs,
    write_fn: Callable[[Table, DataFrame], object],
) -> None:
    """Apply a batch of rules together, then write each rule's matches to its output table.

    Intermediate matches are stored per text rather than per rule, since a copy of the input for every rule would
    require a sort.
    """

    def write_rule(rule: Rule, found: DataFrame) -> None:
        matches_col = F.expr(
            f"flatten(filter(found, one -> one.rule_id = {rule.rule_id}L).matches)"
        )
        rule_matches_df = found.filter(_has_rule_match(rule.rule_id)).select(
            "input", F.explode(matches_col).alias("values")
        )
        result_cols = (
            F.col("values")[i].alias(name)
            for i, name in enumerate(
                unique_column_names(rule.columns, outputs.inputs.names)
            )
        )
        write_fn(
            outputs.tables[rule.rule_id],
            rule_matches_df.select("input.*", *result_cols),
        )

    spark = texts.sparkSession
    apply_rules = partial(matches_by_text, texts, outputs.inputs.names, lists=lists)
    # Label rules match every text, so materializing their matches would only copy the input.
    label_rules = [rule for rule in rules if rule.rule_id in lists.labels]
    run_in_parallel(
        spark, *(partial(write_rule, rule, apply_rules([rule])) for rule in label_rules)
    )
    # Join-based dictionary matching produces separate rows, which the other rules do not need to scan.
    join_rules = lists.searched if lists.searched and lists.matcher.joins else []
    for rule_group in filter(
        None,
        ([rule for rule in rules if rule not in label_rules + join_rules], join_rules),
    ):
        with scratch_steps(spark):
            dfs_by_rule = _materialize_matches_by_rule(
                apply_rules(rule_group), rule_group
            )
            run_in_parallel(
                spark,
                *(
                    partial(write_rule, rule, dfs_by_rule[rule.rule_id])
                    for rule in rule_group
                ),
            )


def run_rules(
    rules: DataFrame,
    xml_files: DataFrame,
    input_path: str,
    output_folder: str,
    omit: Sequence[str] = (),
    rules_per_scan: int = RULES_PER_SCAN,
) -> RuleOutputs:
    """Apply the valid ``rules`` to the annotated Parquet table at ``input_path``; report and skip invalid ones.

    Each rule's table is written in a single commit, so rerunning an interrupted call runs only the uncommitted rules.
    Different rules or a different input therefore need a new ``output_folder``. Every match repeats all input columns
    except those in ``omit``. Repeating ``sentences`` makes the output quadratic in text length, so omit it unless it
    is needed.
    """
    spark = rules.sparkSession
    texts = ensure_parallelism(spark.read.parquet(input_path))
    report_table = Table(spark, f"{output_folder}/report")
    report_table.append(validate_rules(rules, xml_files), 0)
    valid_rules, outputs = _outputs(
        report_table.read(), texts.drop(*omit).schema, output_folder, Table
    )
    for batch in batched(
        (
            rule
            for rule in valid_rules
            if not outputs.tables[rule.rule_id].has_commit(0)
        ),
        rules_per_scan,
    ):
        with scratch_steps(spark):
            _run_rule_batch(
                texts,
                batch,
                load_lists(batch, xml_files),
                outputs,
                lambda table, df: table.append(df, 0),
            )
    return outputs


def run_rules_on_store(
    rules: DataFrame,
    xml_files: DataFrame,
    store: AnnotationStore,
    days: Column | Sequence[Column],
    output_folder: str,
) -> RuleOutputs:
    """Apply the valid ``rules`` to the stored posts selected by ``days``, a predicate on ``received_day``.

    Only the selected day partitions are read, and no annotation is run. Those partitions are overwritten in each
    rule's table, and the others are left unchanged. Matches include the post columns and the day column.

    Multiple predicates produce one run each, executed in order and committed separately. The runs share the validated
    rules and loaded dictionaries.
    """
    report_df = overwrite_and_read(
        validate_rules(rules, xml_files), f"{output_folder}/report"
    )
    days_per_run = [
        store.days(condition)
        for condition in ([days] if isinstance(days, Column | str) else days)
    ]
    posts_df = store.read()
    table_factory = partial(PartitionedTable, partition_by=DAY_COLUMN)
    valid_rules, outputs = _outputs(
        report_df, posts_df.drop(*STORE_COLUMNS).schema, output_folder, table_factory
    )
    for batch in batched(valid_rules, RULES_PER_SCAN):
        with scratch_steps(posts_df.sparkSession):
            lists = load_lists(batch, xml_files)
            for run_days in days_per_run:
                overwrite_days = partial(
                    PartitionedTable.replace_partitions, also=run_days
                )
                _run_rule_batch(
                    posts_df.filter(F.col(DAY_COLUMN).isin(run_days)),
                    batch,
                    lists,
                    outputs,
                    overwrite_days,
                )
    return outputs
