"""Read and parse user-written watchlists: TOML files with ``[[search]]`` and ``[[product]]`` entries."""

import json
import tomllib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, inline, udf, when

from pricetrail.functions.parsing import parse_json
from pricetrail.operators.ordering import number_rows

_DOCUMENT_SCHEMA = """error string, content struct<
    search: array<struct<name:string, query:string, domain_id:string, max_products:string,
                         include:string, exclude:string>>,
    product: array<struct<url:string, id:string, group:string>>>"""


def read_files(spark: SparkSession, watchlist_dir: str) -> DataFrame:
    """Read a directory's TOML files as watchlists. The ID is a hash of the file name, so it is stable across edits."""
    files_df = spark.read.text(watchlist_dir, wholetext=True, pathGlobFilter="*.toml")
    return files_df.selectExpr(
        "xxhash64(_metadata.file_name) as watchlist_id",
        "value as body",
        "_metadata.file_name",
    )


def parse_bodies(watchlists_df: DataFrame) -> DataFrame:
    """Add each file's parsed ``content``, and an ``error`` if it is invalid TOML or has an incomplete search."""

    @udf("string", useArrow=True)
    def toml_to_json(body):
        try:
            return json.dumps({"content": tomllib.loads(body)}, default=str)
        except tomllib.TOMLDecodeError as error:
            return json.dumps({"error": str(error)})

    has_incomplete_search = expr(
        "exists(content.search, entry -> entry.name is null or entry.query is null)"
    )
    parsed_df = watchlists_df.select(
        "*", inline(array(parse_json(toml_to_json("body"), _DOCUMENT_SCHEMA)))
    )
    return parsed_df.withColumn(
        "error",
        coalesce(
            "error", when(has_incomplete_search, "A search lacks its name or query")
        ),
    )


def extract_search_entries(
    parsed_df: DataFrame, file_order: str = "watchlist_id"
) -> DataFrame:
    """Extract the searches from valid files, numbered in processing order: by file, then by position."""
    return _extract_numbered_entries(
        parsed_df, "search", file_order, "entry_id"
    ).selectExpr(
        "entry_id",
        "watchlist_id",
        "entry.name",
        "entry.query as query_text",
        "entry.domain_id",
        "try_cast(entry.max_products as int) as max_products",
        "entry.include as include_regex",
        "entry.exclude as exclude_regex",
    )


def extract_pin_entries(
    parsed_df: DataFrame, file_order: str = "watchlist_id"
) -> DataFrame:
    """Extract the pinned products from valid files, numbered by file, then by position."""
    return _extract_numbered_entries(
        parsed_df, "product", file_order, "pin_id"
    ).selectExpr(
        "pin_id",
        "watchlist_id",
        "entry.url",
        "entry.id as product_ref",
        "entry.group as group_name",
    )


def _extract_numbered_entries(
    parsed_df: DataFrame, section: str, file_order: str, id_column: str
) -> DataFrame:
    entries_df = parsed_df.filter("error is null").selectExpr(
        "watchlist_id",
        f"{file_order} as file_order",
        f"posexplode(content.{section}) as (position, entry)",
    )
    return number_rows(entries_df, ["file_order", "position"], id_column)
