"""Detect likely duplicate products in the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricetrail.functions.text import clean_name, words
from pricetrail.operators.graph import connected_components
from pricetrail.operators.similarity import find_similar_pairs
from pricetrail.operators.skew import skew_join
from pricetrail.plans.models.silver import LISTING_KEYS
from pricetrail.workspace import materialize


def find_connected_products(listing_days: DataFrame) -> DataFrame:
    """Group products that share items into connected components, each labelled with its minimum product ID.

    Linking an item's products only to its minimum product ID yields the same components as linking all pairs.
    """
    listings = materialize(listing_days.select(*LISTING_KEYS).distinct())
    hubs = listings.groupBy("item_id").agg(
        F.min("product_id").alias("dst"), count("*").alias("products")
    )
    edges = skew_join(listings, hubs.filter("products > 1"), ["item_id"]).selectExpr(
        "product_id as src", "dst"
    )

    components = materialize(
        connected_components(edges).withColumnRenamed("node", "product_id")
    )
    component_stats = components.groupBy("component").agg(
        F.min("product_id").alias("lowest"), count("*").alias("members")
    )
    return (
        listings.select("product_id")
        .distinct()
        .join(
            skew_join(components, component_stats, ["component"]), "product_id", "left"
        )
        .selectExpr(
            "product_id",
            "coalesce(lowest, product_id) as group_id",
            "coalesce(members, 1) as group_size",
        )
    )


def find_similar_names(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return product pairs whose display names have a word overlap ratio of at least ``threshold``."""
    name_tokens = products.select(
        "product_id", words(clean_name("name")).alias("words")
    )
    return find_similar_pairs(name_tokens, "product_id", "words", threshold).toDF(
        "product_a", "product_b", "similarity"
    )
