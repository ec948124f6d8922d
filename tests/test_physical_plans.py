"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from pricetrail.operators.intervals import find_overlapping_versions
from pricetrail.operators.skew import skew_join
from pricetrail.plans.dashboard import queries as dashboard
from pricetrail.plans.insights import bargains
from pricetrail.plans.models import gold, silver
from pricetrail.plans.models import queries as models
from pricetrail.plans.operations import queries as operations
from tests.builders import day, make_df


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_listing_days_shuffles_once_after_partial_deduplication(spark, data_dir):
    listing_days = models.listing_days(spark, data_dir)
    post_shuffle, pre_shuffle = get_physical_plan(listing_days).split(
        "Exchange hashpartitioning"
    )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert (
        sum("from_json" in line for line in post_shuffle.splitlines()) == 1
        and "from_json" not in pre_shuffle
    )
    assert "warranty" not in post_shuffle


@pytest.mark.parametrize(
    "model",
    [
        silver.listing_versions,
        gold.product_facts,
        bargains.inflated_discounts,
        lambda df: gold.price_changes(silver.listing_versions(df)),
        lambda df: bargains.find_prices_below_median(gold.product_facts(df)),
    ],
)
def test_per_product_models_add_one_shuffle_and_no_join(spark, data_dir, model):
    result = model(models.listing_days(spark, data_dir, silver.DETAIL_COLUMNS))
    assert count_shuffles(result) == 2
    assert "Join" not in get_physical_plan(result)


def test_product_lookup_uses_predicate_pushdown(spark, data_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(product_id,P7)" in get_physical_plan(
            dashboard.product_history(spark, data_dir, "P7")
        )


@pytest.mark.parametrize(
    "query",
    [operations.late_arrivals, operations.request_stats, operations.stale_products],
)
def test_metadata_reports_prune_payload_column(spark, data_dir, query):
    assert not re.search(
        r"FileScan parquet \[[^]]*payload", get_physical_plan(query(spark, data_dir))
    )


def test_fetch_summary_counts_listings_before_sorting(spark, data_dir):
    post_sort, pre_sort = get_physical_plan(
        operations.fetch_summary(spark, data_dir)
    ).rsplit("Sort [", 1)
    assert "from_json" in pre_sort and "payload" not in post_sort


def test_recent_runs_avoids_global_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        operations.recent_runs(spark, data_dir)
    )


def test_hot_key_overlaps_are_distributed_across_partitions(spark):
    open_versions = [("one", version_n, day(1), None) for version_n in range(400)]
    versions = make_df(
        spark,
        "key string, version_n bigint, valid_from date, valid_to date",
        open_versions,
    )
    pairs = find_overlapping_versions(versions, ["key"])
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 399 // 2
    assert max(partition_sizes) <= sum(partition_sizes) / 2


def test_skew_join_lets_aqe_split_hot_key_unlike_plain_join(spark, settings):
    facts = spark.range(0, 60_000, 1, 8).select(
        expr("if(id % 3 = 0, id % 500, -1) as key"), xxhash64("id")
    )
    summary = facts.groupBy("key").count()
    small_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(small_thresholds):
        plain_join_df = facts.join(summary, "key")
        skew_join_df = skew_join(facts, summary, ["key"])
        assert len(plain_join_df.collect()) == len(skew_join_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(plain_join_df)
