"""Evaluate the machine learning models on holdout data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, when

from pricetrail.learning import catalogue, forecast, outliers, price_drops, queries
from pricetrail.plans.models import gold, silver
from pricetrail.plans.models import queries as models
from pricetrail.workspace import stage
from tests.builders import append_input_files, day, detail, make_df, listing, prices
from tests.comparison import rows
from tests.random_market import patterned_responses


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("market"), api_responses=patterned_responses(seed=6)
    )


@pytest.fixture(params=["sample", "planted"])
def tables(request, data_dir, planted) -> str:
    return data_dir if request.param == "sample" else planted


@pytest.fixture(scope="module")
def days(spark, planted):
    return stage(models.listing_days(spark, planted, silver.DETAIL_COLUMNS))


@pytest.fixture(scope="module")
def today(spark, planted):
    return models.today(spark, planted)


def with_prices_tripled(df, condition):
    return df.withColumn(
        "price",
        when(condition, col("price") * 3).otherwise(col("price")).cast("decimal(14,2)"),
    )


def absolute_log_errors(predicted, actual) -> np.ndarray:
    return np.abs(
        np.log(np.asarray(predicted, dtype=float) / np.asarray(actual, dtype=float))
    )


def test_price_drop_model_meets_auc_threshold(spark, tables):
    scored = queries.price_drop_model(spark, tables).toPandas()
    n_pos = scored.dropped.sum()
    n_neg = (~scored.dropped).sum()
    auc = (
        scored.probability.rank()[scored.dropped].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.65
    assert scored.probability.between(0, 1).all()
    assert scored.snapshot_date.min() == models.today(spark, tables) - timedelta(days=7)


def test_price_drop_features_do_not_leak_future_data(days, today):
    cutoff = today - timedelta(days=10)

    def collect_features(df):
        examples = price_drops.build_labelled_examples(df).where(
            col("snapshot_date") == cutoff
        )
        return {row.listing_day_id: list(row.features) for row in examples.collect()}

    assert (
        collect_features(days)
        == collect_features(with_prices_tripled(days, col("snapshot_date") > cutoff))
        != {}
    )


def test_fair_price_model_outperforms_median_baseline(spark, tables):
    scored = queries.fair_price_model(spark, tables).toPandas()
    train_df = models.listing_days(spark, tables).where(
        ~catalogue.is_holdout() & (col("currency_id") == "ARS")
    )
    median = train_df.agg(F.median("price")).first()[0]
    assert np.median(
        absolute_log_errors(scored.fair_price, scored.price)
    ) <= 0.6 * np.median(absolute_log_errors(median, scored.price))


def test_fair_price_model_does_not_leak_holdout_prices(spark, planted, days, today):
    def collect_predictions(df) -> list[float]:
        return [
            row[-1]
            for row in rows(
                catalogue.predict_fair_prices(
                    df, models.stg_products(spark, planted), today
                )
            )
        ]

    assert collect_predictions(
        with_prices_tripled(days, catalogue.is_holdout())
    ) == pytest.approx(collect_predictions(days))


def test_models_learn_price_and_domain_from_large_vocabulary(spark):
    rng = random.Random(3)
    model_prices = [round(10 ** rng.uniform(2, 6)) for _ in range(3000)]
    responses = []
    for i in range(15_000):
        product_id, model_id = f"P{i}", i // 5
        responses.append(
            detail(
                product_id,
                1,
                f"Phone m{model_id} {rng.choice('abcdefg')}",
                domain_id=f"D{model_id}",
            )
        )
        responses.append(prices(product_id, 1, listing("A", model_prices[model_id])))
    responses = stage(make_df(spark, "api_responses", responses))
    products = stage(silver.products(responses))

    scored = catalogue.predict_fair_prices(
        silver.listing_days(responses), products, day(1)
    ).toPandas()
    baseline_error = np.median(
        absolute_log_errors(np.median(model_prices), scored.price)
    )
    assert (
        np.median(absolute_log_errors(scored.fair_price, scored.price))
        <= 0.1 * baseline_error
    )
    model_names_df = products.withColumn("name", regexp_extract("name", r"m\d+", 0))
    assert (
        catalogue.predict_domains(model_names_df)
        .where("domain_id = predicted_domain")
        .count()
        == 3000
    )


def test_domain_classifier_accuracy_on_holdout_products(spark, tables):
    labelled = (
        queries.domain_classifier(spark, tables)
        .where("domain_id is not null")
        .toPandas()
    )
    assert labelled.product_id.str[-1].isin(["0", "5"]).all()
    assert (labelled.domain_id == labelled.predicted_domain).mean() >= 0.8


def test_prediction_interval_covers_about_80_percent_of_prices(spark, tables):
    result = queries.min_price_forecast(spark, tables).toPandas()
    assert (result.low_price > 0).all() and result.forecast_price.between(
        result.low_price, result.high_price
    ).all()
    assert set(result.groupby("product_id").size()) == {7}

    observed = result.dropna(subset="actual_price")
    actual = observed.actual_price.astype(float)
    assert 0.7 <= actual.between(observed.low_price, observed.high_price).mean() <= 0.9
    assert (
        absolute_log_errors(observed.forecast_price, actual).mean()
        <= 1.1 * absolute_log_errors(observed.last_price, actual).mean()
    )
    assert (observed.high_price / observed.low_price).median() <= 1.5


def test_prediction_interval_widens_with_days_since_last_observation(spark):
    rng = random.Random(8)
    records = [
        ("gone 14", day(46), 100.0),
        ("gone 30", day(30), 100.0),
        ("gone 200", day(-140), 100.0),
    ]
    for product in range(40):
        random_walk = np.exp(
            np.cumsum([rng.gauss(0, 0.01) for _ in range(60)])
        ).tolist()
        records += [
            (f"P{product}", day(i + 1), 100 * level)
            for i, level in enumerate(random_walk)
        ]
    history = make_df(
        spark, "product_id string, snapshot_date date, min_price double", records
    )
    first_day = forecast.backtest_forecast(history, day(67)).where(
        col("forecast_date") == day(61)
    )
    widths = dict(
        rows(first_day.selectExpr("product_id", "ln(high_price / low_price)"))
    )
    for gap_days in (14, 30, 200):
        assert widths[f"gone {gap_days}"] == pytest.approx(
            2.563 * 0.01 * (gap_days + 1) ** 0.5, rel=0.15
        )


def test_forecast_does_not_leak_future_data(days, today):
    def collect_forecasts(df):
        return rows(
            forecast.backtest_forecast(gold.compute_daily_min_prices(df), today).drop(
                "actual_price"
            )
        )

    assert collect_forecasts(days) == collect_forecasts(
        with_prices_tripled(days, col("snapshot_date") > today - timedelta(days=7))
    )


def test_seller_segments_meet_explained_variance_threshold(spark, tables):
    sellers = queries.seller_segments(spark, tables).toPandas()
    features = sellers.filter(like="_share").assign(size=np.log(sellers.listing_days))
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(sellers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(sellers.segment) == {0, 1, 2, 3}
    assert inertia <= 0.65 * features.size


def test_detects_injected_outliers_without_false_positives(spark):
    rng = random.Random(4)
    outliers_by_day = {
        3: [listing("typo", 20000)],
        5: [listing("bait", 60)],
        7: [listing("dollars", 1, currency_id="USD")],
    }
    responses = []
    for day_num in range(1, 11):
        new_listings = [
            listing(f"N{n}", rng.randint(900, 1100), condition="new") for n in range(6)
        ]
        used_listings = [
            listing(f"U{n}", rng.randint(450, 550), condition="used") for n in range(2)
        ]
        responses.append(
            prices(
                "P",
                day_num,
                *new_listings,
                *used_listings,
                *outliers_by_day.get(day_num, []),
            )
        )
        responses.append(
            prices(
                "single",
                day_num,
                listing("only", 7000 if day_num == 4 else 700, condition="new"),
            )
        )
        responses.append(
            prices(
                "imported",
                day_num,
                listing("abroad", 3, currency_id="USD", condition="new"),
            )
        )
    flagged = outliers.detect_price_outliers(
        silver.listing_days(make_df(spark, "api_responses", responses))
    )
    assert rows(flagged, "snapshot_date", "item_id", "reason", "sets_extreme") == [
        (day(3), "typo", "too_high", True),
        (day(4), "only", "too_high", True),
        (day(5), "bait", "too_low", True),
        (day(7), "dollars", "other_currency", True),
    ]


@pytest.mark.parametrize("trained", [False, True])
def test_models_handle_minimal_data(spark, tmp_path, trained):
    responses = [
        detail("P0", 1, "--"),
        prices("P0", 19, listing("A", 10)),
        prices("P0", 20, listing("A", 9)),
    ]
    if trained:
        responses += [
            detail("P1", 1, ""),
            prices("P1", 1, listing("B", 50)),
            prices("P1", 2, listing("B", 50)),
        ]
    input_dir = append_input_files(tmp_path, api_responses=responses)

    assert rows(
        queries.price_drop_model(spark, input_dir), "dropped", "probability"
    ) == [(True, 1 / (2 + trained))]
    assert rows(queries.fair_price_model(spark, input_dir), "fair_price") == [
        (pytest.approx(50) if trained else None,)
    ]
    assert rows(queries.domain_classifier(spark, input_dir), "predicted_domain") == [
        ("PHONES" if trained else None,)
    ]
    assert (
        rows(queries.min_price_forecast(spark, input_dir), "forecast_price")
        == [(50,)] * 7 * trained
    )
    assert rows(queries.seller_segments(spark, input_dir), "segment") == [(0,)]
