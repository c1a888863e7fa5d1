"""Input table schemas and readers. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factmill.model import Layer, sentences_type
from factmill.plans.sizing import (
    MAX_SPLIT_BYTES,
    ensure_parallelism,
    deduplicate_by_key,
)
from factmill.sources import files


def article_schema(layers: Layer = Layer.ALL) -> str:
    """Return the DDL schema of parsed articles with only the given annotation layers."""
    sentences_ddl = sentences_type(layers).simpleString()
    return f"article_id bigint, outlet string, published_at timestamp, text string, sentences {sentences_ddl}"


SCHEMAS = {
    "posts": (
        "post_id bigint, username string, text string, posted_at timestamp, received_at timestamp, "
        "channels array<string>, geo struct<lat:double,lon:double>, trust_score decimal(5,2)"
    ),
    "post_revisions": "revision_id bigint, post_id bigint, revised_at timestamp, kind string, text string",
    "feed_lines": "line_id bigint, file_name string, payload string",
    "parsed_articles": article_schema(),
    "labelled_posts": f"post_id bigint, text string, sentences {sentences_type().simpleString()}",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "dictionary_entries": "entry_id bigint, entity string, entry string",
    "dictionary_edits": "edit_id bigint, edited_at timestamp, kind string, entity string, entry string",
    "dictionary_files": "file_name string, xml_text string",
    "watchlist": "watch_id bigint, entity string, entry string",
    "gazetteer": "phrase string, entity string",
    "lexicon": "form string, lemma string, pos string, freq bigint",
    "extraction_rules": "rule_id bigint, extractor string, args array<struct<kind:string,val:string>>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_articles(spark: SparkSession, data_dir: str, layers: Layer) -> DataFrame:
    """Read parsed articles, scanning only ``layers``, since Spark cannot prune nested fields through lambdas."""
    return ensure_parallelism(
        spark.read.schema(article_schema(layers)).parquet(
            table_path(data_dir, "parsed_articles")
        )
    )


def read_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each post's ``post_id`` and ``text`` for annotation, deduplicated by ``post_id``."""
    return ensure_parallelism(
        deduplicate_by_key(
            read_table(spark, data_dir, "posts").select("post_id", "text"), "post_id"
        )
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read long documents. Their files have few rows and often a single row group, which Spark cannot split."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents"), bytes_per_core=MAX_SPLIT_BYTES
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing folder or a single file as a stream with an explicit schema."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only folders and glob patterns, so turn the file name into a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return read_stream(spark, table_path(data_dir, name), SCHEMAS[name])
