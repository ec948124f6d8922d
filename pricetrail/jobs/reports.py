"""Dashboard reports served from a built lake. Reports read only the stored gold tables and the public run log."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pricetrail.jobs.warehouse import Warehouse
from pricetrail.plans.dashboard import changes, market, movers, products
from pricetrail.plans.operations import runs
from pricetrail.sources.inputs import SCHEMAS


@dataclass(frozen=True)
class Choices:
    """User-selected report parameters. Search filters apply to the price change reports; ``None`` means no filter."""

    now: datetime
    period_days: int = changes.FEED_WINDOW_DAYS
    searches: Sequence[str] | None = None
    without_searches: Sequence[str] = ()
    product_id: str | None = None


class _GoldSnapshot:
    """Cached warehouse reads, shared by reports that are built together."""

    def __init__(self, warehouse: Warehouse, choices: Choices):
        self.choices = choices
        self._warehouse = warehouse
        self._read = cache(warehouse.read)

    def __getitem__(self, model: str) -> DataFrame:
        return self._read(model)

    @cached_property
    def today(self) -> date | None:
        return self._warehouse.newest_date()

    @cached_property
    def log(self) -> DataFrame:
        public_schema = StructType.fromDDL(SCHEMAS["extract_runs"])
        return runs.select_public_log(
            self._warehouse.lake.extract_runs.read().to(public_schema)
        )

    def grid(self) -> DataFrame:
        return products.grid(self["fct_product_daily"], self["dim_product"], self.today)

    def feed(self, days: int | None = None) -> DataFrame:
        days = self.choices.period_days if days is None else days
        feed_df = changes.feed(
            self["fct_price_changes"], self["dim_product"], self.today, days
        )
        if self.choices.searches is None and not self.choices.without_searches:
            return feed_df
        return changes.filter_by_searches(
            feed_df, self.choices.searches, self.choices.without_searches
        )

    def states(self) -> DataFrame:
        return market.sellers_by_state(self["dim_seller"], self.today)

    def offers(self) -> DataFrame:
        return products.offers(self["fct_listing_daily"], self["dim_seller"])


REPORTS: dict[str, Callable[[_GoldSnapshot], DataFrame]] = {
    "overview": lambda gold: market.overview(gold["fct_listing_daily"], gold.today),
    "price_index": lambda gold: market.price_index(gold["fct_product_daily"]),
    "market_mix": lambda gold: market.market_mix(
        gold["fct_listing_daily"], gold["dim_seller"], gold.today
    ),
    "sellers_by_state": _GoldSnapshot.states,
    "sellers_by_state_top": lambda gold: market.get_top_states(gold.states()),
    "movers_table": lambda gold: movers.movers_table(gold["mart_weekly_movers"]),
    "top_movers": lambda gold: movers.top_movers(gold["mart_weekly_movers"]),
    "changes_summary": lambda gold: changes.summary(
        gold["fct_price_changes"], gold.today
    ),
    "recent_price_changes": lambda gold: changes.add_feed_row_number(gold.feed()),
    "price_changes_table": lambda gold: changes.format_feed(gold.feed()),
    "changed_searches": lambda gold: changes.get_ordered_searches(
        changes.add_feed_row_number(gold.feed())
    ),
    "changes_per_day": lambda gold: changes.count_daily_changes(
        changes.filter_by_searches(gold.feed())
    ),
    "changes_kpis": lambda gold: changes.compute_kpis(
        changes.filter_by_searches(gold.feed(max(changes.KPI_PERIOD_DAYS))), gold.today
    ),
    "products_with_history": lambda gold: products.filter_with_price_history(
        gold["dim_product"], gold["fct_product_daily"]
    ),
    "daily_grid": _GoldSnapshot.grid,
    "change_heatmap": lambda gold: products.build_heatmap(gold.grid(), gold.today),
    "product_cards": lambda gold: products.build_cards(gold.grid()),
    "product_history": lambda gold: products.history(
        gold["fct_product_daily"], gold.choices.product_id
    ),
    "product_history_long": lambda gold: products.unpivot_price_history(
        gold["fct_product_daily"]
    ),
    "product_listings": _GoldSnapshot.offers,
    "listing_table": lambda gold: products.format_offers(gold.offers()),
    "recent_runs": lambda gold: runs.recent(gold.log),
    "run_health": lambda gold: runs.compute_health_metrics(gold.log, gold.choices.now),
    "runs_per_day": lambda gold: runs.count_daily_runs(gold.log),
    "run_table": lambda gold: runs.format_run_log(gold.log),
}


def build_reports(
    warehouse: Warehouse, choices: Choices, report_names: Iterable[str] = REPORTS
) -> dict[str, DataFrame]:
    """Build the requested reports in full, without modifying any stored table."""
    gold = _GoldSnapshot(warehouse, choices)
    return {name: REPORTS[name](gold) for name in report_names}
