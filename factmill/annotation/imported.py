"""Validate and import annotations from an external parser."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from factmill.errors import InvalidCall
from factmill.functions.arrays import array_length, let, sorted_distinct
from factmill.functions.quoting import Sql
from factmill.functions.text import chunks, slice_chunks
from factmill.model import Layer, sentences_type
from factmill.sources.outputs import Table

FAULT_COLUMNS = (
    "bad_offsets",
    "missing_tags",
    "broken_edges",
    "repeated_edges",
    "missing_graphs",
)


def require_columns(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``InvalidCall`` if a column or nested field is missing or has the wrong type. Extra fields are allowed."""
    if differences := _schema_differences(df.schema, expected_schema, ""):
        raise InvalidCall(f"The input does not fit: {'; '.join(differences)}.")


def require_annotations(
    df: DataFrame, column: str = "sentences", layers: Layer = Layer.ALL
) -> None:
    """Raise ``InvalidCall`` if ``column`` does not contain the given annotation layers."""
    require_columns(df, StructType().add(column, sentences_type(layers)))


def _schema_differences(actual: DataType, expected: DataType, path: str) -> list[str]:
    if type(actual) is not type(expected):
        return [
            f"{path} is of type {actual.typeName()} instead of {expected.typeName()}"
        ]
    if isinstance(expected, ArrayType):
        return _schema_differences(actual.elementType, expected.elementType, path)
    differences = []
    for field in expected if isinstance(expected, StructType) else ():
        field_path = f"{path}.{field.name}" if path else field.name
        if field.name in actual.names:
            differences += _schema_differences(
                actual[field.name].dataType, field.dataType, field_path
            )
        else:
            differences.append(f"{field_path} is missing")
    return differences


def filter_fully_annotated(df: DataFrame) -> DataFrame:
    """Return the rows that have text, sentences and a dependency graph for every sentence."""
    return df.filter("text IS NOT NULL AND forall(sentences, s -> s.edges IS NOT NULL)")


def _sum_over_sentences(sentence_expr: Sql) -> Sql:
    return (
        f"coalesce(aggregate(sentences, 0, (total, s) -> total + {sentence_expr}), 0)"
    )


def _count_bad_offsets() -> Sql:
    text_at_offsets = slice_chunks("pieces", "t.begin_char", "t.end_char")
    in_bounds = (
        "0 <= t.begin_char AND t.begin_char <= t.end_char AND t.end_char <= text_length"
    )
    misaligned_tokens = f"filter(s.tokens, t -> if({in_bounds}, NOT {text_at_offsets} <=> t.word, TRUE))"
    return let(
        text_length="length(text)",
        pieces=chunks("text"),
        then=_sum_over_sentences(array_length(misaligned_tokens)),
    )


def with_fault_counts(articles_df: DataFrame) -> DataFrame:
    """Add ``n_tokens``, a count for each of ``FAULT_COLUMNS`` and a ``status`` of 'unparsed', 'faulty' or 'ok'."""
    require_columns(
        articles_df,
        StructType().add("text", StringType()).add("sentences", sentences_type()),
    )
    # Token indices may not match array positions here, so fall back to a scan if an edge endpoint is not at its index.
    endpoint_checks = (
        f"(get(s.tokens, e.{endpoint}).i = e.{endpoint} OR array_contains(s.tokens.i, e.{endpoint}))"
        for endpoint in ("gov", "dep")
    )
    valid_edges = (
        f"filter(s.edges, e -> e.reln IS NOT NULL AND {' AND '.join(endpoint_checks)})"
    )
    count_exprs = {
        "n_tokens": _sum_over_sentences(array_length("s.tokens")),
        "bad_offsets": _count_bad_offsets(),
        "missing_tags": _sum_over_sentences(
            array_length(
                "filter(s.tokens, t -> t.lemma IS NULL OR t.pos IS NULL OR t.ner IS NULL)"
            )
        ),
        "broken_edges": _sum_over_sentences(
            f"{array_length('s.edges')} - {array_length(valid_edges)}"
        ),
        "repeated_edges": _sum_over_sentences(
            let(
                sound=valid_edges,
                then=f"{array_length('sound')} - {array_length(sorted_distinct('sound'))}",
            )
        ),
        "missing_graphs": _sum_over_sentences("int(s.edges IS NULL)"),
    }
    status = (
        F.when(F.col("text").isNull() | F.col("sentences").isNull(), "unparsed")
        .when(F.greatest(*FAULT_COLUMNS) > 0, "faulty")
        .otherwise("ok")
    )
    return articles_df.withColumns(
        {name: F.expr(expr) for name, expr in count_exprs.items()}
    ).withColumn("status", status)


def import_annotations(
    articles_df: DataFrame, path: str, load_id: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Validate and write one batch of articles in a single pass. The import is idempotent per ``load_id``.

    Returns the table's two partitions: the annotations of the articles with status 'ok', and the quarantined rows.
    """
    table = Table(articles_df.sparkSession, path, partition_by="part")
    partition = F.when(F.col("status") == "ok", "annotations").otherwise("quarantine")
    table.append(with_fault_counts(articles_df).withColumn("part", partition), load_id)
    return table.read_partition("annotations"), table.read_partition("quarantine")
