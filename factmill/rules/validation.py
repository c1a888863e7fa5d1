"""Validate registered extraction rules before any text is read.

A rule specifies an ``extractor`` and its ``args``, each with a ``kind`` (string, bool, int or column) and a ``val``.
Rule patterns are restricted to the basic syntax of :mod:`factmill.operators.patterns`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.errors import BadDictionary, BadPattern, InvalidCall
from factmill.functions.quoting import regexes_to_validate
from factmill.functions.row_wise import row_wise_udf
from factmill.operators.base import (
    AnnotationExtractor,
    Extractor,
    normalize_entity_types,
)
from factmill.operators.entities import EntityExtractor
from factmill.operators.graph_pattern import GraphPatternExtractor
from factmill.operators.patterns import GraphPattern, TokenPattern
from factmill.operators.relations import RelationPatternExtractor, VerbRelationExtractor
from factmill.operators.token_pattern import TokenPatternExtractor
from factmill.sources.xml_dictionaries import file_statuses, parse_files

TEXT_COLUMN = "text"

# The name and kind of each constant argument. The text column follows them, and extra arguments are ignored.
SIGNATURES = {
    "entity": (("type", "string"), ("grouping", "bool")),
    "dictionary": (("type", "string"), ("file_name", "string")),
    "relation_verb": (("lemma", "string"),),
    "relation_pattern": (("pattern", "string"),),
    "graph_pattern": (("pattern", "string"),),
    "token_pattern": (("pattern", "string"),),
}
_ALLOWED_VALUES = {"bool": ("true", "false"), "column": (TEXT_COLUMN,)}
_PATTERN_TYPES = {
    "relation_pattern": GraphPattern,
    "graph_pattern": GraphPattern,
    "token_pattern": TokenPattern,
}
_SINGLE_ARG_EXTRACTORS = {
    "relation_verb": VerbRelationExtractor,
    "relation_pattern": RelationPatternExtractor,
    "graph_pattern": GraphPatternExtractor,
    "token_pattern": TokenPatternExtractor,
}


def build_annotation_extractor(
    extractor: str, arg_values: Sequence[str], basic: bool = True
) -> AnnotationExtractor:
    """Build the extractor for any call type except 'dictionary'. Rules are restricted to the ``basic`` syntax."""
    if extractor == "entity":
        return EntityExtractor(
            arg_values[0], arg_values[1] == "true", join="first_last"
        )
    argument = (
        _PATTERN_TYPES[extractor].parse(arg_values[0], basic)
        if extractor in _PATTERN_TYPES
        else arg_values[0]
    )
    return _SINGLE_ARG_EXTRACTORS[extractor](argument)


def _find_signature_error(
    extractor: str | None, args: list[dict | None]
) -> tuple[str, str] | None:
    if extractor not in SIGNATURES:
        return (
            "unknown_extractor",
            f"The extractor must be one of {', '.join(SIGNATURES)}, not {extractor!r}.",
        )
    signature = (*SIGNATURES[extractor], ("text", "column"))
    if len(args) < len(signature):
        usage = ", ".join(f"{kind} {name}" for name, kind in signature)
        missing_message = (
            f"Argument {len(args) + 1} ({signature[len(args)][0]}) is missing"
        )
        return (
            "too_few_arguments",
            f"{missing_message}; the call is {extractor}({usage}).",
        )
    for position, ((name, kind), arg) in enumerate(zip(signature, args), start=1):
        allowed = _ALLOWED_VALUES.get(kind)
        if (
            not arg
            or arg["kind"] != kind
            or arg["val"] is None
            or (allowed and arg["val"] not in allowed)
        ):
            expected = f"the {kind} {' or '.join(allowed)}" if allowed else f"a {kind}"
            return (
                InvalidCall.status,
                f"Argument {position} ({name}) must be {expected}.",
            )
    return None


def _check_call(extractor: str | None, args: list[dict | None] | None) -> dict:
    """Validate a call's signature and arguments. The caller validates its dictionary file and regular expressions."""
    if signature_error := _find_signature_error(extractor, args or []):
        return {"status": signature_error[0], "message": signature_error[1]}
    arg_values = [arg["val"] for arg in args[: len(SIGNATURES[extractor])]]
    result = {"status": "ok"}
    try:
        if extractor == "dictionary":
            normalize_entity_types(arg_values[0])
            return result | {"columns": Extractor.results, "file_name": arg_values[1]}
        if extractor in _PATTERN_TYPES:
            result["regexes"] = regexes_to_validate(
                _PATTERN_TYPES[extractor].parse(arg_values[0], basic=True).regexes
            )
        return result | {
            "columns": build_annotation_extractor(extractor, arg_values).columns
        }
    except InvalidCall as error:
        return result | {
            "status": error.status,
            "message": f"Argument 1 ({SIGNATURES[extractor][0][0]}): {error}",
        }


def validate_rules(rules: DataFrame, xml_files: DataFrame) -> DataFrame:
    """Add a ``status`` to each rule, with ``result_columns`` if it is 'ok' and an error ``message`` otherwise."""
    validate_udf = row_wise_udf(
        _check_call,
        "struct<status:string,message:string,columns:array<string>,file_name:string,regexes:array<string>>",
    )
    file_status_df = file_statuses(parse_files(xml_files)).withColumn(
        "uploaded", F.lit(True)
    )
    # Compile regexes on the JVM, where they will run; Python's regex engine uses a different dialect.
    invalid_regex_sql = "get(filter(regexes, regex -> try_reflect('java.util.regex.Pattern', 'compile', regex) IS NULL), 0)"
    validated_df = (
        rules.select("*", F.inline(F.array(validate_udf("extractor", "args"))))
        .join(file_status_df, "file_name", "left")
        .withColumn("broken_regex", F.expr(invalid_regex_sql))
        .withColumn(
            "problem",
            F.expr(
                "if(file_name IS NULL OR uploaded, problem, 'There is no such file.')"
            ),
        )
    )
    status = (
        F.when(F.col("problem").isNotNull(), BadDictionary.status)
        .when(F.col("broken_regex").isNotNull(), BadPattern.status)
        .otherwise(F.col("status"))
    )
    message = F.coalesce(
        F.concat(F.lit("Argument 2 (file_name): "), "problem"),
        F.concat(
            F.lit("Argument 1 (pattern): The regular expression /"),
            "broken_regex",
            F.lit("/ does not parse."),
        ),
        "message",
    )
    result_columns = F.when(status == "ok", F.array_join("columns", ","))
    return validated_df.select(
        *rules.columns,
        status.alias("status"),
        result_columns.alias("result_columns"),
        message.alias("message"),
    )
