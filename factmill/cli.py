"""The command line: run one extraction call, SQL statements or a table of rules, and train models."""

import argparse
import pkgutil
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from factmill.annotation.annotator import RuleAnnotator
from factmill.annotation.external import ExternalAnnotator
from factmill.errors import InvalidCall
from factmill.learning.annotator import LearnedAnnotator, train_annotator
from factmill.operators.base import Annotations, Extractor
from factmill.operators.dictionary import DictionaryExtractor
from factmill.operators.entities import EntityExtractor
from factmill.plans.sizing import ensure_parallelism
from factmill.rules.runner import run_rules
from factmill.rules.validation import SIGNATURES, build_annotation_extractor
from factmill.session import get_session
from factmill.sources.inputs import read_stream
from factmill.sources.outputs import Table
from factmill.sources.xml_dictionaries import read_xml_files
from factmill.sql.statements import ExtractionSql
from factmill.streaming.extraction import start_extraction


def _add_extract_command(subparsers: argparse._SubParsersAction) -> None:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="file or folder with the texts")
    common.add_argument(
        "--format", default="parquet", help="its format, such as parquet, json or csv"
    )
    common.add_argument(
        "--schema",
        help="its columns, such as 'username string, text string'; a stream needs them",
    )
    common.add_argument("--text", default="text", help="the column to extract from")
    common.add_argument(
        "--output",
        required=True,
        help="folder for the output table and a stream's progress",
    )
    common.add_argument("--name", default="matches", help="name of the output table")
    common.add_argument(
        "--stream",
        action="store_true",
        help="read only the files that earlier runs have not",
    )
    common.add_argument(
        "--interval",
        help="keep the stream running, with a batch every '10 seconds', say",
    )
    common.add_argument(
        "--gazetteer", help="Parquet table of names for the rule-based annotator"
    )
    common.add_argument(
        "--lexicon", help="Parquet table of word forms for the rule-based annotator"
    )
    common.add_argument(
        "--models", help="folder of trained models to annotate with instead"
    )
    common.add_argument(
        "--user-model",
        help="or 'module:function', which the executors call to load your own model",
    )
    common.set_defaults(run=_extract)

    extract = subparsers.add_parser(
        "extract", help="run one extraction call on a table or a stream"
    )
    extractor_parsers = extract.add_subparsers(dest="extractor", required=True)
    for extractor, signature in SIGNATURES.items():
        subparser = extractor_parsers.add_parser(extractor, parents=[common])
        for name, arg_type in signature:
            subparser.add_argument(
                name, choices=("true", "false") if arg_type == "bool" else None
            )
        if extractor == "entity":
            subparser.add_argument(
                "--join", choices=("full", "first_last"), default="full"
            )
        if extractor == "dictionary":
            subparser.add_argument("--single-entry-unconditional", action="store_true")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="factmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    _add_extract_command(subparsers)

    sql = subparsers.add_parser(
        "sql", help="run SQL statements that call extractors on a stream"
    )
    sql.add_argument(
        "statements",
        nargs="+",
        type=Path,
        help="files of one statement each, named like its output",
    )
    sql.add_argument("--input", required=True, help="folder that the texts arrive in")
    sql.add_argument(
        "--format", default="parquet", help="its format, such as parquet, json or csv"
    )
    sql.add_argument(
        "--schema",
        required=True,
        help="its columns, such as 'username string, text string'",
    )
    sql.add_argument(
        "--view", default="texts", help="the name under which the statements see it"
    )
    sql.add_argument(
        "--output",
        required=True,
        help="folder for the output tables and their progress",
    )
    sql.add_argument(
        "--interval",
        help="keep the stream running, with a batch every '10 seconds', say",
    )
    sql.add_argument(
        "--gazetteer", help="Parquet table of names for the rule-based annotator"
    )
    sql.add_argument(
        "--lexicon", help="Parquet table of word forms for the rule-based annotator"
    )
    sql.set_defaults(run=_run_sql)

    rules = subparsers.add_parser(
        "rules", help="run every valid rule of a table over annotated texts"
    )
    rules.add_argument("--rules", required=True, help="Parquet table of rules")
    rules.add_argument(
        "--dictionaries",
        required=True,
        help="folder of the XML dictionaries that rules name",
    )
    rules.add_argument(
        "--input",
        required=True,
        help="Parquet table with the columns text and sentences",
    )
    rules.add_argument(
        "--output", required=True, help="folder for the report and the matches"
    )
    rules.add_argument(
        "--omit",
        nargs="*",
        default=(),
        help="input columns not to repeat in every match",
    )
    rules.set_defaults(run=_run_rules)

    train = subparsers.add_parser(
        "train", help="train taggers and a parser on parsed articles"
    )
    train.add_argument(
        "--input",
        required=True,
        help="Parquet table with the columns article_id, text and sentences",
    )
    train.add_argument("--output", required=True, help="folder for the models")
    train.set_defaults(run=_run_train)
    return parser


def _build_extractor(spark: SparkSession, args: argparse.Namespace) -> Extractor:
    if args.extractor == "entity":
        return EntityExtractor(args.type, args.grouping == "true", join=args.join)
    if args.extractor == "dictionary":
        unconditional = args.single_entry_unconditional
        return DictionaryExtractor.from_xml(
            spark, args.type, args.file_name, single_entry_unconditional=unconditional
        )
    values = [getattr(args, name) for name, _ in SIGNATURES[args.extractor]]
    return build_annotation_extractor(args.extractor, values, basic=False)


def _resolve_annotations(
    spark: SparkSession, args: argparse.Namespace, texts: DataFrame
) -> Annotations:
    if args.models:
        return LearnedAnnotator(spark, args.models)
    if loader_name := args.user_model:
        annotator = ExternalAnnotator(lambda: pkgutil.resolve_name(loader_name)())
        annotator.try_loading(spark)
        return annotator
    if "sentences" in texts.columns and not (args.gazetteer or args.lexicon):
        return "sentences"
    return _load_rule_annotator(spark, args)


def _load_rule_annotator(
    spark: SparkSession, args: argparse.Namespace
) -> RuleAnnotator:
    return RuleAnnotator(
        *(path and spark.read.parquet(path) for path in (args.gazetteer, args.lexicon))
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    extractor = _build_extractor(spark, args)
    if args.stream or args.interval:
        if not args.schema:
            raise InvalidCall("A stream needs --schema.")
        texts = read_stream(spark, args.input, args.schema, args.format)
        extractors = {args.name: extractor}
        annotations = _resolve_annotations(spark, args, texts)
        start_extraction(
            texts,
            extractors,
            args.output,
            args.text,
            annotations,
            interval=args.interval,
        ).wait()
    else:
        texts = ensure_parallelism(
            spark.read.load(args.input, args.format, args.schema)
        )
        table = Table(spark, f"{args.output}/{args.name}")
        if not table.append(
            extractor(texts, args.text, _resolve_annotations(spark, args, texts)), 0
        ):
            raise InvalidCall(f"The table {table.path} exists already.")


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = {args.view: read_stream(spark, args.input, args.schema, args.format)}
    statements = {
        file.stem: file.read_text(encoding="utf-8") for file in args.statements
    }
    ExtractionSql(spark, _load_rule_annotator(spark, args)).start(
        inputs, statements, args.output, args.interval
    ).wait()


def _run_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = spark.read.parquet(args.rules)
    xml_files = read_xml_files(spark, args.dictionaries)
    outputs = run_rules(rules, xml_files, args.input, args.output, args.omit)
    for rule in outputs.report.filter("status != 'ok'").orderBy("rule_id").collect():
        print(f"Rule {rule.rule_id} was skipped ({rule.status}). {rule.message}")


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    train_annotator(ensure_parallelism(spark.read.parquet(args.input)), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid calls exit with a usage error before any text is read."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or get_session(), args)
    except InvalidCall as error:
        parser.error(str(error))
