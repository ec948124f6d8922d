"""Tests for results with no exact SQL equivalent: a least-squares fit and sketch-based approximations."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from pricetrail.plans.insights import levels, queries
from pricetrail.plans.models import queries as models
from tests.builders import append_input_files, at, day, make_df
from tests.comparison import rows
from tests.random_market import random_responses

PRODUCT_DAYS_SCHEMA = "snapshot_date date, product_id string, min_price decimal(14,2)"


@pytest.fixture(scope="module", params=["sample", "broken"])
def tables(request, spark, data_dir, tmp_path_factory) -> str:
    """Return the path to the sample tables, or to synthetic data with invalid rows and a gap of over a week."""
    if request.param == "sample":
        return data_dir
    responses = [
        row
        for row in random_responses(seed=3, products=60)
        if not day(8) < row["snapshot_date"] < day(18)
    ]
    return append_input_files(
        tmp_path_factory.mktemp("market"), api_responses=responses
    )


@pytest.fixture(scope="module")
def listing_days(spark, tables) -> list[dict]:
    return models.listing_days(spark, tables).toArrow().to_pylist()


def test_fixed_effects_index_matches_least_squares_fit(spark):
    rng = random.Random(2)
    # Products overlap only with their neighbours in time, which is the hard case for an iterative solver.
    cells = [
        (date, product)
        for product in range(20)
        for date in range(product, product + rng.randint(2, 4))
    ]
    observations = [
        (day(date), f"P{product}", Decimal(rng.randint(50, 5000)))
        for date, product in cells
    ]
    num_dates = max(date for date, _ in cells) + 1
    design_matrix = np.zeros((len(cells), num_dates + 20))
    for index, (date, product) in enumerate(cells):
        design_matrix[index, [date, num_dates + product]] = 1
    fitted = np.linalg.lstsq(
        design_matrix, np.log([float(price) for *_, price in observations])
    )[0][:num_dates]

    disconnected_rows = [
        (day(50), "alone", Decimal(5)),
        (day(51), "alone", Decimal(6)),
        (day(60), "once", Decimal(7)),
    ]
    index = rows(
        levels.compute_fixed_effects_index(
            make_df(spark, PRODUCT_DAYS_SCHEMA, observations + disconnected_rows)
        )
    )
    assert [value for *_, value in index[:num_dates]] == pytest.approx(
        100 * np.exp(fitted - fitted[0]), rel=1e-9
    )
    assert index[num_dates:] == [
        (day(50), 1, None),
        (day(51), 1, None),
        (day(60), 1, None),
    ]


def test_usd_conversion_uses_latest_valid_rate(spark):
    offers = [(day_number, 100, "ARS") for day_number in (1, 4, 9, 30)] + [
        (2, 100, None),
        (2, 11, "USD"),
        (9, 1, "USD"),
    ]
    price_rows = [
        (day(day_number), "P", Decimal(price), currency)
        for day_number, price, currency in offers
    ]
    published_rates = [(2, 99, at(2)), (2, 10, at(3)), (3, 0, at(3)), (5, 20, at(5))]
    rate_rows = [
        (day(day_number), Decimal(rate), published_at)
        for day_number, rate, published_at in published_rates
    ]
    converted_df = levels.convert_prices_to_usd(
        make_df(
            spark,
            "snapshot_date date, product_id string, price decimal(14,2), currency_id string",
            price_rows,
        ),
        make_df(spark, "usd_rates", rate_rows),
    )
    assert rows(converted_df, "snapshot_date", "usd") == [
        (day(2), 10),
        (day(4), 10),
        (day(9), 1),
        (day(30), 5),
    ]


def test_weekly_reach_approximates_exact_distinct_counts(spark, tables, listing_days):
    reach = rows(queries.approx_market_reach(spark, tables))
    assert [row[0] for row in reach] == sorted(
        {row["snapshot_date"] for row in listing_days}
    )
    for date, count, *estimates in reach:
        window_rows = [
            row
            for row in listing_days
            if date - timedelta(days=6) <= row["snapshot_date"] <= date
        ]
        assert count == len(window_rows)
        for estimate, keys in zip(
            estimates,
            (["product_id"], ["product_id", "item_id"], ["seller_id"]),
            strict=True,
        ):
            assert estimate == pytest.approx(
                len({tuple(row[key] for key in keys) for row in window_rows}),
                rel=0.05,
                abs=2,
            )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, tables, listing_days
):
    domains = dict(rows(models.stg_products(spark, tables), "product_id", "domain_id"))
    prices_by_group = defaultdict(list)
    for row in sorted(listing_days, key=lambda row: row["price"]):
        labels = (domains.get(row["product_id"]), row["currency_id"])
        prices_by_group[
            row["snapshot_date"],
            *("unknown" if label is None else label for label in labels),
        ].append(row["price"])

    quantiles_by_group = {
        row[:3]: row[3:] for row in rows(queries.approx_price_quantiles(spark, tables))
    }
    assert quantiles_by_group.keys() == prices_by_group.keys()
    for key, (count, *quantiles) in quantiles_by_group.items():
        assert count == len(prices_by_group[key]) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = [
                rank
                for rank, observed in enumerate(prices_by_group[key], start=1)
                if observed == price
            ]
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
