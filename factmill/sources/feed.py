"""Parse raw JSON lines into typed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Message fields and their required JSON types.
MESSAGE_FIELDS = {
    "post_id": "BIGINT",
    "username": "STRING",
    "text": "STRING",
    "posted_at": "STRING",
}

# JSON allows duplicate keys, and the last value is used. Without this setting, Spark treats them as malformed.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_ISO_INSTANT = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(:[0-9]{2}(?:[.,][0-9]+)?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"


def _parse_timestamp(raw_timestamp: Column) -> Column:
    date_hour_minute, seconds, utc_offset = (
        F.regexp_extract(raw_timestamp, _ISO_INSTANT, group) for group in (1, 2, 3)
    )
    seconds = F.when(seconds == "", ":00").otherwise(F.translate(seconds, ",", "."))
    return F.when(
        date_hour_minute != "",
        F.concat(date_hour_minute, seconds, utc_offset).try_cast("timestamp_ltz"),
    )


def parse_messages(lines_df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``status`` and, where it is 'ok', the typed ``post_id``, ``username``, ``text`` and ``posted_at``.

    The status is the first that applies: 'malformed' (not exactly one JSON object), 'bad_id' (ID is not a 64-bit
    integer), 'bad_text' (text is not a string) or 'ok'. Invalid usernames and timestamps become null, and bad records
    never raise an error. Evaluate the result with ``PARSER_SETTINGS`` applied.
    """
    # Spark's parser stops after the first value and ignores trailing content. To detect it, parse the line as the
    # first element of an array whose second element is the line's own checksum, which the line cannot forge.
    checksum = F.md5(payload_col)
    parsed_df = lines_df.withColumn(
        "_json",
        F.try_parse_json(
            F.concat(F.lit("["), payload_col, F.lit(',"'), checksum, F.lit('"]'))
        ),
    )
    is_object = F.col(payload_col).rlike(r"\A[ \t\r\n]*\{") & (
        F.try_variant_get("_json", "$[1]", "string") == checksum
    )

    def extract_field(name: str) -> Column:
        path = f"$[0].{name}"
        expected_type = MESSAGE_FIELDS[name]
        actual_type = F.schema_of_variant(F.try_variant_get("_json", path, "variant"))
        return F.when(
            actual_type == expected_type,
            F.try_variant_get("_json", path, expected_type),
        )

    typed_df = parsed_df.select(
        *lines_df.columns,
        is_object.alias("_object"),
        *(extract_field(n).alias(n) for n in MESSAGE_FIELDS),
    )
    status = (
        F.when(~F.col("_object").eqNullSafe(True), "malformed")
        .when(F.col("post_id").isNull(), "bad_id")
        .when(F.col("text").isNull(), "bad_text")
        .otherwise("ok")
    )
    return typed_df.withColumn(
        "posted_at", _parse_timestamp(F.col("posted_at"))
    ).select(
        *lines_df.columns,
        status.alias("status"),
        *(F.when(status == "ok", F.col(n)).alias(n) for n in MESSAGE_FIELDS),
    )
