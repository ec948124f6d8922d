"""Predict a product's domain and fair price from its catalogue description."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    right,
    size,
    struct,
    zeroifnull,
)

from pricetrail.functions.text import clean_name, words
from pricetrail.functions.times import days_before
from pricetrail.learning.ridge import fit_trait_weights
from pricetrail.operators.picking import first_per_key
from pricetrail.operators.skew import skew_join
from pricetrail.plans.models.silver import LISTING_KEYS
from pricetrail.workspace import materialize

LISTING_FEATURE_COLUMNS = (
    "condition",
    "listing_type_id",
    "free_shipping",
    "logistic_type",
)
_PRODUCT_FEATURE_COLUMNS = ("domain_id", "brand", "line", "internal_memory", "ram")
# Additive smoothing: the pseudocount for a word never seen in a domain.
_SMOOTHING = 1e-3


def is_holdout() -> Column:
    """Return a predicate for holdout products, which are excluded from training and used for evaluation."""
    return right("product_id", lit(1)).isin("0", "5")


def predict_domains(products: DataFrame) -> DataFrame:
    """Predict the domain of holdout and unlabelled products with naive Bayes on the words in their names.

    The model is a table of counts by word and domain. Each name is scored against the domains that share a word
    with it. Names with no in-vocabulary words fall back to the most frequent domain.
    """
    tokenized_df = materialize(
        products.select("product_id", "domain_id", words("name").alias("words"))
    )
    tokenized_df = tokenized_df.filter("words is not null")
    is_training = col("domain_id").isNotNull() & ~is_holdout()
    training_df = tokenized_df.filter(is_training).withColumnRenamed(
        "domain_id", "domain"
    )
    scoring_df = tokenized_df.filter(~is_training)

    word_counts = materialize(
        training_df.select("domain", explode("words").alias("word"))
        .groupBy("word", "domain")
        .count()
    )
    vocabulary = word_counts.select("word").distinct()
    domain_stats = training_df.groupBy("domain").agg(
        count("*").alias("products"), F.sum(size("words")).alias("length")
    )
    scoring_words = skew_join(
        scoring_df.select("product_id", explode("words").alias("word")),
        vocabulary,
        ["word"],
    )
    scoring_words = scoring_words.withColumn(
        "known_words", count("*").over(Window.partitionBy("product_id"))
    )

    evidence_df = (
        skew_join(scoring_words, word_counts, ["word"])
        .groupBy("product_id", "known_words", "domain")
        .agg(F.sum(log1p(col("count") / _SMOOTHING)).alias("evidence"))
    )
    log_normalizer = log(
        col("length") / _SMOOTHING + vocabulary.agg(count("*")).scalar()
    )
    score = F.round(
        log("products") + col("evidence") - col("known_words") * log_normalizer, 9
    )
    scored_df = skew_join(evidence_df, domain_stats, ["domain"], "left").withColumn(
        "score", score
    )
    predictions = first_per_key(scored_df, ["product_id"], [desc("score"), "domain"])
    most_frequent_domain = domain_stats.agg(
        max_by("domain", struct("products", "domain"))
    ).scalar()
    return scoring_df.join(predictions, "product_id", "left").select(
        "product_id",
        "domain_id",
        coalesce("domain", most_frequent_domain).alias("predicted_domain"),
    )


def predict_fair_prices(
    listing_days: DataFrame, products: DataFrame, today: date | None
) -> DataFrame:
    """Predict fair prices with a hedonic regression of log ARS price on name words, attributes and listing terms.

    Scores today's listings of holdout products. Training rows with the same product and terms are averaged
    first, and all products are weighted equally so that best sellers don't dominate the fit.
    """
    ars_listings = listing_days.filter("currency_id = 'ARS'")
    features = concat(
        coalesce(words(clean_name("name")), array()),
        array(
            *(
                concat_ws("=", lit(name), lower(name))
                for name in (*_PRODUCT_FEATURE_COLUMNS, *LISTING_FEATURE_COLUMNS)
            )
        ),
    ).alias("traits")
    sample_weight = col("days") / F.sum("days").over(Window.partitionBy("product_id"))
    training_df = materialize(
        ars_listings.filter(~is_holdout())
        .groupBy("product_id", *LISTING_FEATURE_COLUMNS)
        .agg(avg(log("price")).alias("label"), count("*").alias("days"))
        .join(products, "product_id")
        .select(features, "label", sample_weight.alias("weight"))
    )
    offers = (
        ars_listings.filter(is_holdout() & (col("snapshot_date") == days_before(today)))
        .join(products, "product_id")
        .select(*LISTING_KEYS, "price", features)
    )
    intercept = training_df.selectExpr("sum(weight * label) / sum(weight)").first()[0]
    if intercept is None:
        return offers.selectExpr(*LISTING_KEYS, "price", "double(null) as fair_price")

    coefficients = fit_trait_weights(
        training_df.withColumn("label", col("label") - intercept)
    )
    offer_features = offers.withColumn("trait", explode(array_distinct("traits"))).drop(
        "traits"
    )
    fair_price = exp(intercept + zeroifnull(F.sum("effect"))).alias("fair_price")
    return (
        skew_join(offer_features, coefficients, ["trait"], "left")
        .groupBy(*LISTING_KEYS, "price")
        .agg(fair_price)
    )
