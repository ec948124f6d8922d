"""Plans optimized for large inputs match the default plans' results and avoid shuffling wide rows."""

import gzip
import json
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from pricetrail.jobs import daily, queries
from pricetrail.jobs.warehouse import Warehouse
from pricetrail.operators import differences, sizing
from pricetrail.plans.insights import bargains
from pricetrail.plans.models import gold, silver
from pricetrail.session import OPEN_FILES_SETTING
from pricetrail.sources.inputs import read_input
from pricetrail.stores import listings
from pricetrail.stores.lake import Lake
from pricetrail.workspace import stage
from tests.builders import append_input_files, at, make_df, listing, no_sellers, prices
from tests.comparison import assert_same_rows, rows
from tests.random_market import random_responses


@pytest.fixture
def large(monkeypatch):
    monkeypatch.setattr(sizing, "LARGE_BYTES", 0)


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each table, keyed by table name."""
    tables = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        tables[path.split("/")[-2]] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return tables


def has_exchange_or_sort(df: DataFrame) -> bool:
    return bool(
        re.search(
            r"\b(Exchange|Sort) ", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def test_validates_responses_without_sort_or_shuffle(spark, monkeypatch):
    responses = make_df(spark, "api_responses", random_responses(seed=3, days=12))
    default_df = silver.get_validated_elements(responses)
    monkeypatch.setattr(sizing, "LARGE_BYTES", 0)
    optimized_df = silver.get_validated_elements(responses)
    assert has_exchange_or_sort(default_df) and not has_exchange_or_sort(optimized_df)
    assert_same_rows(optimized_df, default_df)


@pytest.mark.parametrize(
    "ids", [(7, 7, 8), (7, 8, 7), (None, 0, None), (-1, 63, -(2**63))]
)
def test_keeps_latest_response_regardless_of_ids(spark, large, ids):
    records = [prices("P", 1, listing("A", 1), hour=9), prices("P", 1, listing("A", 2))]
    records += [prices("Q", 1, listing("A", 3))]
    responses = make_df(
        spark,
        "api_responses",
        [{**record, "id": row_id} for record, row_id in zip(records, ids)],
    )
    assert rows(silver.listing_days(responses), "product_id", "price") == [
        ("P", 2),
        ("Q", 3),
    ]


def test_only_groups_that_differ_are_compared_row_by_row(spark, large, monkeypatch):
    schema = "key int, part int, a string, b string, tags array<string>"
    unchanged = [(key, 9, "x", "y", []) for key in range(10, 60)]
    old = [
        (1, 1, "x", None, None),
        (2, 2, "", "", ["t", None]),
        (3, None, "", "", []),
        (5, 5, "", "", []),
    ]
    new = [
        (1, 1, None, "x", None),
        (2, 2, "", "", [None, "t"]),
        (4, 4, "", "", []),
        (5, 6, "", "", []),
    ]
    compared_counts = []
    side_by_side = differences.side_by_side

    def capture_row_counts(left, right, key):
        compared_counts.extend([left.count(), right.count()])
        return side_by_side(left, right, key)

    monkeypatch.setattr(differences, "side_by_side", capture_row_counts)
    dfs = [make_df(spark, schema, unchanged + records) for records in (old, new)]
    assert rows(differences.diff_rows(*dfs, "key", ["part"])) == [
        ("1", "changed", ["a", "b"]),
        ("2", "changed", ["tags"]),
        ("3", "removed", []),
        ("4", "added", []),
        ("5", "changed", ["part"]),
    ]
    assert compared_counts == [4, 4]


def test_backfill_shuffles_only_affected_product_days(
    spark, tmp_path, large, monkeypatch
):
    on_time = [prices(product, 1, listing("A", 10)) for product in "PQRS"]
    late_fields = {"hour": 15, "loaded_at": at(9)}
    late = [
        prices("P", 1, listing("A", 8), listing("B", 9), **late_fields),
        no_sellers("Q", 1, **late_fields),
    ]
    shuffled_products = set()

    def spy_on(operator):
        def wrapper(df, *args):
            shuffled_products.update(rows(df, "product_id"))
            return operator(df, *args)

        return wrapper

    monkeypatch.setattr(listings, "leading_rows", spy_on(listings.leading_rows))
    monkeypatch.setattr(queries, "side_by_side", spy_on(queries.side_by_side))
    result = queries.late_arrivals_backfill(
        spark, append_input_files(tmp_path, api_responses=on_time + late)
    )
    assert rows(result, "product_id", "item_id", "outcome", "old_price", "price") == [
        ("P", "A", "replaced", 10, 8),
        ("P", "B", "added", None, 9),
        ("Q", "A", "removed", 10, 10),
        ("R", "A", "kept", 10, 10),
        ("S", "A", "kept", 10, 10),
    ]
    assert shuffled_products == {("P",), ("Q",)}


def test_date_ordered_responses_load_into_bronze_and_silver_without_shuffle(
    spark, tmp_path, large, written
):
    responses = read_input(
        spark,
        append_input_files(tmp_path, api_responses=random_responses(seed=4, days=6)),
        "api_responses",
    )
    lake = Lake.scratch(spark)
    daily.adopt(lake, responses)
    assert not has_exchange_or_sort(
        written["api_responses"]
    ) and not has_exchange_or_sort(written["stg_listing_prices"])
    assert rows(lake.bronze.responses(), *responses.columns) == rows(responses)
    assert_same_rows(lake.listings.read(), silver.listing_days(responses))
    assert spark.conf.get(OPEN_FILES_SETTING) == "100"


def test_distinguishes_clustered_from_scattered_rows(spark, large):
    df = spark.range(0, 800, 1, 8).selectExpr(
        "id div 150 as in_order", "id % 5 as scattered"
    )
    assert sizing.is_large_and_clustered(
        df, ["in_order"]
    ) and not sizing.is_large_and_clustered(df, ["scattered"])


@pytest.mark.parametrize("open_files", ["0", "2"])
def test_export_is_gzipped_and_clustered_by_run(
    spark, tmp_path, monkeypatch, settings, open_files
):
    records = [
        prices(f"P{i}", 1 + i % 5, listing("A", 1), run_id=f"r{i % 2}")
        for i in range(60)
    ]
    monkeypatch.setattr(queries, "new_folder", lambda *_: str(tmp_path / "out"))
    with settings({OPEN_FILES_SETTING: open_files}):
        summary = queries.bronze_jsonl_export(
            spark, append_input_files(tmp_path, api_responses=records)
        )
    assert rows(summary, "records", "runs", "elements") == [(12, 2, 12)] * 5
    files = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in tmp_path.glob("out/snapshot_date=*/part-*")
    ]
    assert sum(map(len, files)) == 60
    assert (
        sum(len({json.loads(line)["run_id"] for line in lines}) for lines in files)
        == 10
    )


def test_build_writes_listing_facts_without_sort_or_shuffle(
    spark, tmp_path, large, written
):
    responses = read_input(
        spark,
        append_input_files(tmp_path, api_responses=random_responses(seed=4, days=6)),
        "api_responses",
    )
    warehouse = Warehouse(Lake.scratch(spark))
    warehouse.build(
        responses,
        warehouse.lake.tracked.read(),
        ["stg_listing_prices", "fct_listing_daily"],
        tested=False,
    )
    assert not has_exchange_or_sort(written["fct_listing_daily"])
    assert_same_rows(
        warehouse.read("fct_listing_daily"),
        gold.listing_facts(silver.listing_days(responses)),
    )


@pytest.mark.parametrize(
    "model", [bargains.inflated_discounts, silver.listing_versions]
)
def test_history_models_scale_partition_count_with_input_size(
    spark, monkeypatch, model
):
    listing_days = stage(
        silver.listing_days(
            make_df(spark, "api_responses", random_responses(seed=3, days=12))
        )
    )
    default_df = model(listing_days)
    num_partitions = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(
        sizing, "stored_bytes", lambda df: num_partitions * sizing.TASK_BYTES
    )
    repartitioned_df = model(listing_days)
    plan = repartitioned_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(.*?(\d+)\),", plan) == [
        str(num_partitions)
    ]
    assert_same_rows(repartitioned_df, default_df)
