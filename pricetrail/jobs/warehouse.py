"""Build, store and test the nine silver and gold models."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from graphlib import TopologicalSorter

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetrail.operators import checks
from pricetrail.operators.differences import diff_rows
from pricetrail.operators.sizing import is_large
from pricetrail.plans.models import gold, silver
from pricetrail.plans.models.silver import PRODUCT_DAY_KEYS
from pricetrail.plans.operations import freshness
from pricetrail.plans.quality import suites
from pricetrail.plans.quality.suites import SOURCE_TABLE
from pricetrail.sources.table import Table
from pricetrail.stores.lake import Lake

LISTING_DAYS = "stg_listing_prices"
# Size of each thread pool: one builds independent models while the other tests those already built.
CONCURRENT_JOBS = 4


@dataclass(frozen=True)
class Model:
    """A model definition. ``plan`` builds its DataFrame from ``inputs``, the names of upstream sources and models.

    Two versions of a model are diffed row by row only within the ``compare_by`` groups that differ. A ``row_wise``
    model derives each row from one stored row in the same partition, so it needs no shuffle.
    """

    layer: str
    inputs: Sequence[str]
    plan: Callable[..., DataFrame]
    partition_by: Sequence[str] = ()
    amount: str | None = None
    compare_by: Sequence[str] = ()
    row_wise: bool = False


def _build_weekly_movers(product_days: DataFrame, products: DataFrame) -> DataFrame:
    latest_date = product_days.agg(F.max("snapshot_date")).first()[0]
    return gold.rank_moves(
        gold.compute_weekly_moves(product_days, products, latest_date)
    )


MODELS = {
    LISTING_DAYS: Model(
        "silver",
        [SOURCE_TABLE],
        silver.listing_days,
        amount="price",
        compare_by=PRODUCT_DAY_KEYS,
    ),
    "stg_products": Model("silver", [SOURCE_TABLE], silver.products),
    "scd_listing_prices": Model(
        "silver",
        [LISTING_DAYS],
        silver.listing_versions,
        amount="price",
        compare_by=["product_id"],
    ),
    "dim_product": Model("gold", ["stg_products", "tracked"], gold.product_dimension),
    "dim_seller": Model("gold", [LISTING_DAYS], gold.seller_dimension),
    "fct_listing_daily": Model(
        "gold",
        [LISTING_DAYS],
        gold.listing_facts,
        ["snapshot_date"],
        "price",
        PRODUCT_DAY_KEYS,
        row_wise=True,
    ),
    "fct_product_daily": Model(
        "gold",
        [LISTING_DAYS],
        gold.product_facts,
        ["snapshot_date"],
        "min_price",
        PRODUCT_DAY_KEYS,
    ),
    "fct_price_changes": Model(
        "gold",
        ["scd_listing_prices"],
        gold.price_changes,
        ["change_date"],
        "change_amount",
        ["product_id"],
    ),
    "mart_weekly_movers": Model(
        "gold",
        ["fct_product_daily", "dim_product"],
        _build_weekly_movers,
        amount="change_amount",
    ),
}


@dataclass(frozen=True)
class BuildReport:
    """Names of the models that were built, failed a test, or were skipped in strict mode."""

    built: list[str]
    failed: list[str]
    skipped: list[str]


class Warehouse:
    """Manages a lake's models. Each is built from its stored upstream tables, so JSON is parsed only once."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def read(self, name: str) -> DataFrame:
        return (
            self.lake.listings.read()
            if name == LISTING_DAYS
            else self._table(name).read()
        )

    def newest_date(self) -> date | None:
        """Return the latest snapshot date in gold from partition metadata, without scanning rows."""
        dates = [
            partition["snapshot_date"]
            for partition in self._table("fct_product_daily").partitions()
        ]
        return date.fromisoformat(max(dates)) if dates else None

    def build(
        self,
        responses: DataFrame,
        tracked: DataFrame,
        model_names: Iterable[str] = MODELS,
        strict: bool = False,
        load_mark: str | None = None,
        tested: bool = True,
    ) -> BuildReport:
        """Rebuild the given models in dependency order and, if ``tested``, run data tests on them and the responses.

        Completed test results are stored even if the build fails. In ``strict`` mode, models downstream of a table
        that fails a test are skipped. If ``load_mark``, which identifies the version of ``responses``, is given,
        listing days are updated incrementally over the lookback window instead of rebuilt.
        """
        dependencies = {
            name: {*MODELS[name].inputs, *suites.get_required_dimensions(name)}
            for name in model_names
        }
        dataframes = {SOURCE_TABLE: responses, "tracked": tracked}

        def read_table(name: str) -> DataFrame:
            if name not in dataframes:
                dataframes[name] = self.read(name)
            return dataframes[name]

        def run_tests(name: str) -> pa.Table:
            return (
                suites.check_model(name, read_table)
                .selectExpr(f"'{name}' as model", "*")
                .toArrow()
            )

        def store_and_test(name: str) -> None:
            self._store(
                name, [read_table(source) for source in MODELS[name].inputs], load_mark
            )
            dataframes[name] = self.read(name)
            if tested:
                test_futures[name] = self._submit(test_pool, run_tests, name)

        test_futures, built, skipped = {}, [], []
        try:
            with ThreadPoolExecutor(CONCURRENT_JOBS) as test_pool, ThreadPoolExecutor(
                CONCURRENT_JOBS
            ) as build_pool:
                if tested and any(
                    SOURCE_TABLE in sources for sources in dependencies.values()
                ):
                    test_futures[SOURCE_TABLE] = self._submit(
                        test_pool, run_tests, SOURCE_TABLE
                    )
                for level in _group_by_dependency_level(dependencies):
                    if strict:
                        failed_or_skipped = {
                            *_get_failed_models(test_futures),
                            *skipped,
                        }
                        skipped += [
                            name
                            for name in level
                            if dependencies[name] & failed_or_skipped
                        ]
                    level = [name for name in level if name not in skipped]
                    for build_future in [
                        self._submit(build_pool, store_and_test, name) for name in level
                    ]:
                        build_future.result()
                    built += level
        finally:
            self._store_results(
                {
                    name: future
                    for name, future in test_futures.items()
                    if not future.exception()
                }
            )
        return BuildReport(built, _get_failed_models(test_futures), skipped)

    def is_sound(self, responses: DataFrame, now: datetime) -> bool:
        """Return whether the stored test results have no errors and the source is fresh. Warnings are ignored."""
        return checks.checks_passed(
            self.lake.model_tests.read()
        ) and not freshness.is_source_stale(responses, now)

    def differences(self, other: "Warehouse") -> DataFrame:
        """Return a row-level diff of all models against ``other``. It is empty if the warehouses match."""

        def diff_model(name: str) -> DataFrame:
            key = suites.EXPECTATIONS[name].key
            diff_df = diff_rows(
                self.read(name), other.read(name), key, MODELS[name].compare_by
            )
            return diff_df.select(lit(name).alias("model"), "*")

        return reduce(DataFrame.union, map(diff_model, MODELS))

    def inventory(self) -> DataFrame:
        """Return the row count, distinct product count and control total of each stored model."""
        return reduce(DataFrame.unionByName, map(self._measure, MODELS))

    def _submit(self, pool: ThreadPoolExecutor, task: Callable, name: str) -> Future:
        """Submit a task with its own copy of the caller's job group and tags, so cancellation propagates to it."""
        return pool.submit(inheritable_thread_target(self.lake.spark)(task), name)

    def _store(self, name: str, inputs: list[DataFrame], load_mark: str | None) -> None:
        if name != LISTING_DAYS:
            model = MODELS[name]
            clustered = model.row_wise and is_large(*inputs)
            self._table(name).overwrite(model.plan(*inputs), clustered=clustered)
        elif load_mark is None:
            self.lake.listings.rebuild(*inputs)
        else:
            self.lake.listings.update(*inputs, load_mark)

    def _store_results(self, test_futures: dict[str, Future[pa.Table]]) -> None:
        if not test_futures:
            return
        results_table = self.lake.model_tests
        results = self.lake.spark.createDataFrame(
            pa.concat_tables(future.result() for future in test_futures.values())
        )
        if results_table.exists():
            results = results.unionByName(
                results_table.read().filter(~col("model").isin(*test_futures))
            )
        results_table.overwrite(results.hint("rebalance"))

    def _measure(self, name: str) -> DataFrame:
        model, df = MODELS[name], self.read(name)
        product_count_expr = (
            "count(distinct product_id)" if "product_id" in df.columns else "null"
        )
        return df.selectExpr(
            f"'{name}' as model",
            f"'{model.layer}' as layer",
            "count(*) as row_count",
            f"bigint({product_count_expr}) as products",
            f"cast(sum({model.amount or 'null'}) as decimal(28,2)) as amount",
        )

    def _table(self, name: str) -> Table:
        model = MODELS[name]
        return Table(
            self.lake.spark,
            f"{self.lake.root}/{model.layer}/{name}",
            model.partition_by,
        )


def _get_failed_models(test_futures: dict[str, Future[pa.Table]]) -> list[str]:
    """Return the models with an error in their test report (one row per check). Blocks until running tests finish."""
    return [
        name
        for name, future in test_futures.items()
        if checks.ERROR in future.result()["status"].to_pylist()
    ]


def _group_by_dependency_level(
    dependencies: dict[str, set[str]],
) -> Iterable[list[str]]:
    """Yield the selected models in topological order, in groups that depend only on earlier groups."""
    sorter = TopologicalSorter(
        {
            name: upstream & dependencies.keys()
            for name, upstream in dependencies.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield list(ready)
        sorter.done(*ready)
