"""Read and write raw responses as JSON Lines files: ``snapshot_date=<date>/<file>``, one response per line."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    rtrim,
    struct,
    substring_index,
    to_json,
    trim,
    when,
)

from pricetrail.functions.parsing import (
    as_instant,
    is_json,
    parse_json,
    strip_escaped_nul,
)
from pricetrail.functions.times import local_date
from pricetrail.operators.skew import skew_join
from pricetrail.session import enable_concurrent_writers
from pricetrail.sources.inputs import SCHEMAS
from pricetrail.workspace import materialize

FILES_SCHEMA = "path string, length bigint, modified_at timestamp"

_ENVELOPE_SCHEMA = (
    "run_id string, endpoint string, path string, status int, product_id string"
)
_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List landing files as ``FILES_SCHEMA`` rows without reading them. A missing directory yields no rows."""
    try:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(landing_dir)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FILES_SCHEMA).limit(0)
    return files_df.select(
        "path", "length", col("modificationTime").alias("modified_at")
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read a landing directory, or selected files, as ``file_name``, ``line_no`` and ``line_text``.

    Large files are split into blocks. Lines are numbered within each block, then offset by the line count
    of the preceding blocks.
    """
    if not paths:
        return spark.createDataFrame([], SCHEMAS["landing_lines"]).limit(0)
    lines_df = (
        spark.read.option("recursiveFileLookup", True)
        .text(paths)
        .select(
            substring_index("_metadata.file_path", "/", -2).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    lines_df = materialize(lines_df)
    cumulative_line_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = lines_df.groupBy("file_name", "block").agg(
        (cumulative_line_count - F.max("position")).alias("shift")
    )
    return skew_join(lines_df, offsets_df, ["file_name", "block"]).selectExpr(
        "file_name", "int(position + shift) as line_no", "line_text"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate and parse lines into responses. Invalid lines get a rejection ``reason`` and keep ``line_text``.

    Each record's snapshot date comes from its own ``fetched_at``, because a run can span midnight. NUL characters
    are stripped, because many storage systems and tools do not support them.
    """
    deduplicated_df = lines_df.dropDuplicates(["file_name", "line_no"])
    record = parse_json(
        "record",
        f"{_ENVELOPE_SCHEMA}, fetched_at string, params variant, payload variant",
    )
    parsed_df = (
        _extract_raw_payload(
            deduplicated_df.withColumn("record", strip_escaped_nul(col("line_text")))
        )
        .select("*", inline(array(record)))
        .withColumns(
            {
                "fetched_at": as_instant(col("fetched_at")),
                "params": coalesce(_variant_field_as_json("params"), lit("{}")),
                "payload": coalesce("verbatim", _variant_field_as_json("payload")),
            }
        )
    )
    rejection_reason = coalesce(
        when(trim("line_text") == "", "empty_line"),
        when(~is_json(col("record")), "not_json"),
        *(
            when(isnull(column), f"no_{column}")
            for column in ("run_id", "endpoint", "path", "status", "fetched_at")
        ),
    )
    return parsed_df.withColumn("reason", rejection_reason).select(
        "file_name",
        "line_no",
        "run_id",
        local_date("fetched_at").alias("snapshot_date"),
        "endpoint",
        "path",
        "params",
        "status",
        "product_id",
        "fetched_at",
        "payload",
        parse_json("payload", "name string")["name"].alias("payload_name"),
        "reason",
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
    )


def write_responses(
    responses_df: DataFrame, landing_dir: str, compression: str | None = None
) -> None:
    """Append responses to a landing directory. Each partition of ``responses_df`` writes one file per date."""
    envelope = to_json(
        struct("run_id", "endpoint", "path", "status", "product_id", "fetched_at"),
        {**_TIME_OPTIONS, "ignoreNullFields": "false"},
    )
    json_line = concat(
        rtrim(envelope, lit("}")),
        lit(',"params":'),
        _single_line_json("params"),
        lit(',"payload":'),
        _single_line_json("payload"),
        lit("}"),
    )
    enable_concurrent_writers(responses_df.sparkSession)
    responses_df.select("snapshot_date", json_line).write.mode("append").partitionBy(
        "snapshot_date"
    ).text(landing_dir, compression)


def read_responses(
    spark: SparkSession, landing_dir: str, payload_type: str = "variant"
) -> DataFrame:
    """Read the output of :func:`write_responses`. Pass a narrower ``payload_type`` to skip parsing unused fields."""
    schema = f"{_ENVELOPE_SCHEMA}, fetched_at timestamp, params variant, payload {payload_type}, snapshot_date date"
    return spark.read.schema(schema).options(**_TIME_OPTIONS).json(landing_dir)


def _extract_raw_payload(records_df: DataFrame) -> DataFrame:
    """Move the payload text to ``verbatim`` when it is a JSON object and the last field of ``record``.

    This covers nearly all records, and stores the payload unchanged without the cost of parsing and reserializing it.
    """
    prefix = regexp_extract("record", r'(?s)^.*?[{,]\s*"payload"\s*:\s*(?=\{)', 0)
    candidate_payload = expr(
        "substr(record, length(head) + 1, length(record) - length(head) - 1)"
    )
    is_last_field = (
        (col("head") != "") & col("record").endswith("}") & is_json(col("tail"))
    )
    return (
        records_df.withColumn("head", prefix)
        .withColumn("tail", candidate_payload)
        .withColumn("verbatim", when(is_last_field, col("tail")))
        .withColumn("record", expr("nvl2(verbatim, head || 'null}', record)"))
    )


def _variant_field_as_json(field_name: str) -> Column:
    """Serialize a variant field of the record to JSON, mapping JSON null to SQL null.

    Variants preserve numeric precision and string quoting, but cannot represent objects with duplicate keys.
    Such fields parse as null, so they are read from the record as plain strings instead.
    """
    variant_json = when(~is_variant_null(field_name), to_json(field_name))
    return coalesce(
        variant_json, parse_json("record", f"{field_name} string")[field_name]
    )


def _single_line_json(column: str) -> Column:
    """Replace line breaks, which JSON only allows between tokens, with spaces. Invalid JSON becomes JSON null."""
    single_line = replace(replace(column, lit("\n"), lit(" ")), lit("\r"), lit(" "))
    return when(is_json(col(column)), single_line).otherwise("null")
