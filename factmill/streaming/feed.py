"""Streaming ingestion of a raw JSON Lines feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.plans.concurrency import run_in_parallel
from factmill.sources.feed import MESSAGE_FIELDS, PARSER_SETTINGS, parse_messages
from factmill.sources.outputs import Table
from factmill.streaming.job import StreamJob, apply_default_settings, start_job


def _select_valid_messages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") == "ok").select("line_id", *MESSAGE_FIELDS)


def _select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") != "ok").select(
        "line_id", "file_name", "payload", "status"
    )


def start_feed_ingest(
    lines: DataFrame, output_folder: str, interval: str | None = None
) -> StreamJob:
    """Append valid lines to the typed ``messages`` table, and invalid ones with their status to ``quarantine``."""
    spark = lines.sparkSession
    with apply_default_settings(spark, PARSER_SETTINGS):
        parsed_df = parse_messages(lines)
        messages = Table(
            spark, f"{output_folder}/messages", _select_valid_messages(parsed_df).schema
        )
        quarantine = Table(
            spark,
            f"{output_folder}/quarantine",
            _select_invalid_lines(parsed_df).schema,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                run_in_parallel(
                    batch_df.sparkSession,
                    lambda: messages.append(_select_valid_messages(batch_df), batch_id),
                    lambda: quarantine.append(
                        _select_invalid_lines(batch_df), batch_id
                    ),
                )
            finally:
                batch_df.unpersist()

        return start_job(
            parsed_df,
            process_batch,
            {"messages": messages, "quarantine": quarantine},
            output_folder,
            interval,
        )
