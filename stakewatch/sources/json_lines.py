"""Read JSON Lines directories and captured raw lines with an explicit schema.

A line that is not a complete JSON object is classified as ``broken`` and has no fields. A field of the wrong
type is ``mistyped``: it is set to null and the rest of the record is kept. Unknown fields are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stakewatch.functions.clock import TIME_FORMAT
from stakewatch.functions.json_fields import (
    STRICT_JSON_OPTIONS,
    is_field_present,
    is_json_object,
    cast_field,
    to_raw_schema,
)
from stakewatch.schemas import BET_SCHEMA, BET_FIELDS
from stakewatch.sources.folders import materialize

FEED_JSON_OPTIONS = {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"}

_PARSE_ERROR_COLUMN = "_stakewatch_parse_error"

# IDs that fit in the feed's numeric player_id field.
_NUMERIC_ID_PATTERN = r"\A[0-9]{1,18}\z"


def _typed_columns(schema: StructType) -> list[Column]:
    return [cast_field(F.col(field.name), field).alias(field.name) for field in schema]


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    ]


def read_json(
    spark: SparkSession,
    folder: str | list[str],
    schema: StructType = BET_SCHEMA,
    *,
    origin: bool = False,
    **options: str,
) -> DataFrame:
    """Read JSON Lines from ``folder`` (a directory or a list of files), regardless of file extension.

    If a streaming sink wrote the directory, only committed files are read. ``origin`` adds each record's
    source ``file_name``, and the file's modification time as ``arrived_at``.
    """
    reader = spark.read.schema(to_raw_schema(schema)).options(
        **{**STRICT_JSON_OPTIONS, **options}
    )
    return reader.json(folder).select(
        *_typed_columns(schema), *(_file_metadata_columns() if origin else [])
    )


def stream_json(
    spark: SparkSession,
    folder: str,
    schema: StructType = BET_SCHEMA,
    *,
    origin: bool = False,
    **options: str,
) -> DataFrame:
    """Streaming version of ``read_json``. ``options`` accepts source options such as ``maxBytesPerTrigger``."""
    reader = spark.readStream.schema(to_raw_schema(schema)).options(
        **{**STRICT_JSON_OPTIONS, **options}
    )
    return reader.json(folder).select(
        *_typed_columns(schema), *(_file_metadata_columns() if origin else [])
    )


def parse_lines(lines_df: DataFrame, schema: StructType = BET_SCHEMA) -> DataFrame:
    """Parse each ``line``, adding its ``status`` (ok, mistyped or broken) and the fields of ``schema``."""
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _PARSE_ERROR_COLUMN}
    record = F.from_json(
        "line", to_raw_schema(schema).add(_PARSE_ERROR_COLUMN, StringType()), options
    )
    # Wrap from_json in a generator so each line is parsed once, however many downstream filters use its fields.
    raw_df = lines_df.select("*", F.inline_outer(F.array(record)))
    parsed_df = raw_df.select(
        *lines_df.columns,
        (F.col(_PARSE_ERROR_COLUMN).isNotNull() | ~F.col("line").contains("{")).alias(
            "_failed"
        ),
        sum(
            is_field_present(F.col(field.name), field).cast("int") for field in schema
        ).alias("_given"),
        *_typed_columns(schema),
    )
    parse_failed = F.col("_failed")
    non_null_count = sum(F.isnotnull(name).cast("int") for name in schema.fieldNames())
    status = (
        F.when(parse_failed & ~is_json_object(F.col("line")), "broken")
        .when(parse_failed | (non_null_count < F.col("_given")), "mistyped")
        .otherwise("ok")
    )
    return parsed_df.select(
        *lines_df.columns, status.alias("status"), *schema.fieldNames()
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing directory as text, with columns ``file_name``, ``line_no``, ``arrived_at`` and ``line``.

    Large files are read in splits. Lines are numbered within each split, then offset by the number of
    lines in the file's preceding splits.
    """
    lines_df = materialize(
        spark.read.text(folder, lineSep="\n").select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            *_file_metadata_columns(),
            F.monotonically_increasing_id().alias("position"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("position").alias("first"), F.count("*").alias("lines")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("lines")
    offsets_df = splits_df.select(
        *split_keys, (preceding_lines + 1 - F.col("first")).alias("shift")
    )
    line_no = F.col("position") + F.col("shift")
    return lines_df.join(offsets_df, split_keys).select(
        "file_name", line_no.alias("line_no"), "arrived_at", "line"
    )


def to_feed_format(bets_df: DataFrame) -> DataFrame:
    """Select the nine bet fields with a numeric ``player_id``, for writing with ``FEED_JSON_OPTIONS``.

    The feed format cannot represent non-numeric IDs, so they are set to null and omitted from the JSON.
    """
    player_id = F.when(
        F.col("player_id").rlike(_NUMERIC_ID_PATTERN), F.col("player_id").cast("long")
    )
    return bets_df.select(*BET_FIELDS).withColumn("player_id", player_id)


def write_feed(bets_df: DataFrame, folder: str, *, append: bool = False) -> None:
    """Write bets as JSON Lines in the feed format. ``folder`` must not exist unless ``append`` is set."""
    to_feed_format(bets_df).write.mode("append" if append else "errorifexists").options(
        **FEED_JSON_OPTIONS
    ).json(folder)


def read_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a feed directory with its serialized types: ``event_time`` as string and ``player_id`` as bigint."""
    type_overrides = {"event_time": "string", "player_id": "bigint"}
    columns = [
        f"{field.name} {type_overrides.get(field.name, field.dataType.simpleString())}"
        for field in BET_SCHEMA
    ]
    return spark.read.schema(", ".join(columns)).json(folder, mode="FAILFAST")
