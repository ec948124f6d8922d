"""Builders for small, synthetic test inputs."""

import json
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetrail.sources import payloads
from pricetrail.sources.inputs import SCHEMAS

_id_counter = count(1)


def day(day_number: int) -> date:
    """Return the date for a test day number. Day 1 is Monday, 5 January 2026."""
    return date(2026, 1, 4) + timedelta(days=day_number)


def at(day_number: int, hour: float = 12) -> datetime:
    return datetime.combine(day(day_number), time(), UTC) + timedelta(hours=hour)


def listing(item_id, price, seller_id=10, **fields) -> dict:
    return {
        "item_id": item_id,
        "seller_id": seller_id,
        "price": price,
        "currency_id": "ARS",
        **fields,
    }


def response(
    endpoint: str, product_id, day_number: int, body, status=200, hour=12, **overrides
) -> dict:
    """Build an api_responses row. Ids increase in creation order."""
    return {
        "id": next(_id_counter),
        "run_id": f"run-{day_number}",
        "snapshot_date": day(day_number),
        "endpoint": endpoint,
        "path": endpoint.replace("{id}", str(product_id)),
        "params": "{}",
        "status": status,
        "product_id": product_id,
        "fetched_at": at(day_number, hour),
        "payload": json.dumps(body),
        "loaded_at": at(day_number, hour),
        **overrides,
    }


def prices(product_id, day_number: int, *listings, **overrides) -> dict:
    return response(
        payloads.ITEMS_ENDPOINT,
        product_id,
        day_number,
        {"results": listings},
        **overrides,
    )


def no_sellers(product_id: str, day_number: int, **overrides) -> dict:
    return response(
        payloads.ITEMS_ENDPOINT,
        product_id,
        day_number,
        {"message": "none"},
        404,
        **overrides,
    )


def detail(
    product_id: str,
    day_number: int,
    name,
    attributes=(),
    domain_id="PHONES",
    **overrides,
) -> dict:
    entries = [{"id": key, "value_name": value} for key, value in attributes]
    body = {"name": name, "domain_id": domain_id, "attributes": entries}
    return response(payloads.DETAIL_ENDPOINT, product_id, day_number, body, **overrides)


def search_page(query: str, *hits, offset=0, day_number=1, **params) -> dict:
    params_json = json.dumps({"q": query, "offset": offset, **params})
    return response(
        payloads.SEARCH_ENDPOINT,
        None,
        day_number,
        {"results": hits},
        params=params_json,
    )


def make_landing_lines(file_name: str, *records: dict | str) -> list[dict]:
    """Build landing_lines rows from responses or raw text."""

    def to_json(record: dict) -> str:
        envelope = {
            key: record[key]
            for key in ("run_id", "endpoint", "path", "status", "product_id")
        }
        nested = {key: json.loads(record[key]) for key in ("params", "payload")}
        return json.dumps(
            {**envelope, **nested, "fetched_at": record["fetched_at"].isoformat()}
        )

    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_text": record if isinstance(record, str) else to_json(record),
        }
        for line_no, record in enumerate(records, start=1)
    ]


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_arrow_table(schema, rows))


def append_input_files(folder: Path, **tables: list) -> str:
    """Add one Parquet file to each named input table under ``folder``, and return the folder."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(name, rows), table_dir / f"part-{next(_id_counter)}.parquet"
        )
    return str(folder)


def _arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
