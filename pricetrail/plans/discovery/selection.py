"""Select distinct products to track: pins first, then each search in priority order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from pricetrail.functions.text import null_if_empty
from pricetrail.operators.allocation import allocate_by_priority
from pricetrail.operators.picking import first_per_key, latest_per_key
from pricetrail.operators.skew import skew_join
from pricetrail.plans.discovery import watchlists
from pricetrail.plans.models import silver
from pricetrail.sources import payloads
from pricetrail.workspace import materialize

DEFAULT_MAX_PRODUCTS = 10
# Accepted hits to consider per product in a search's quota; lower-ranked hits are rarely relevant.
HITS_PER_PRODUCT = 3
PREVIEW_NAMES = 15


def get_products_with_sellers(probes: DataFrame) -> DataFrame:
    """Return products whose latest probe found sellers. Timestamp ties favour the successful probe."""
    latest_probes = first_per_key(
        probes, ["product_id"], [desc("fetched_at"), "status"]
    )
    return latest_probes.filter(col("status") == payloads.OK).select("product_id")


def get_pinned_products(pins: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return pinned products found in the catalogue, keeping the first pin per product. Sellers aren't required."""
    resolved = watchlists.resolve_pins(pins).filter("product_id is not null")
    first_pins = first_per_key(resolved, ["product_id"], ["pin_id"])
    return first_pins.join(catalogue, "product_id").select(
        "product_id", "domain_id", "search", "watchlist_id"
    )


def shortlist_candidates(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each entry's top accepted candidates, deduplicated by product, with the entry's ``quota``."""
    quotas = entries.select(
        "entry_id",
        "watchlist_id",
        col("name").alias("search"),
        coalesce("max_products", lit(DEFAULT_MAX_PRODUCTS)).cast("long").alias("quota"),
    )
    top_candidates = (
        candidates.filter("accepted")
        .join(quotas, "entry_id")
        .withColumn(
            "look",
            row_number().over(Window.partitionBy("entry_id").orderBy("search_rank")),
        )
        .filter(col("look") <= col("quota") * HITS_PER_PRODUCT)
    )
    return first_per_key(
        top_candidates, ["entry_id", "product_id"], ["search_rank"]
    ).drop("accepted", "look")


def assign_products_to_searches(
    entries: DataFrame, candidates: DataFrame, probes: DataFrame, pinned: DataFrame
) -> DataFrame:
    """Fill each entry's quota with its top candidates that have sellers and aren't already pinned or assigned."""
    eligible = get_products_with_sellers(probes).join(pinned, "product_id", "left_anti")
    shortlist = skew_join(
        shortlist_candidates(entries, candidates), eligible, ["product_id"]
    )
    return allocate_by_priority(
        shortlist, "entry_id", "product_id", "search_rank", "quota"
    )


def discover(
    entries: DataFrame, pins: DataFrame, responses: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return all selected products with their catalogue name, falling back to the name in the search hit."""
    catalogue = silver.products(responses)
    pinned = get_pinned_products(pins, catalogue)
    assigned = assign_products_to_searches(
        entries, watchlists.build_candidates(entries, responses), probes, pinned
    )
    selected = _with_catalogue_names(
        pinned.unionByName(assigned, allowMissingColumns=True), catalogue
    )
    return selected.select(
        "product_id", "name", "domain_id", "search", "watchlist_id", "entry_id"
    )


def preview_searches_independently(
    entries: DataFrame, responses: DataFrame, probes: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Preview each entry's selection, ignoring pins and other entries, with seller counts and current assignments."""
    shortlist = shortlist_candidates(
        entries, watchlists.build_candidates(entries, responses)
    )
    selected = (
        skew_join(shortlist, get_products_with_sellers(probes), ["product_id"])
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("entry_id").orderBy("search_rank")),
        )
        .filter("place <= quota")
    )
    ok_responses = silver.filter_price_responses(responses).filter(
        col("status") == payloads.OK
    )
    seller_counts = latest_per_key(
        ok_responses, ["product_id"], silver.RESPONSE_ORDER
    ).select("product_id", payloads.paging_total("payload").alias("sellers"))
    enriched = skew_join(
        _with_catalogue_names(selected, silver.products(responses)),
        seller_counts,
        ["product_id"],
        "left",
    )
    return enriched.join(
        tracked.selectExpr("product_id", "search as tracked_search"),
        "product_id",
        "left",
    ).select(
        "entry_id",
        "place",
        "product_id",
        "name",
        "domain_id",
        "sellers",
        "tracked_search",
    )


def preview(
    entries: DataFrame, pins: DataFrame, responses: DataFrame, probes: DataFrame
) -> DataFrame:
    """Summarise each entry's selected products and top rejected names, to help tune its patterns."""
    candidates = materialize(watchlists.build_candidates(entries, responses))
    assigned = assign_products_to_searches(
        entries,
        candidates,
        probes,
        get_pinned_products(pins, silver.products(responses)),
    )
    running_window = Window.partitionBy("entry_id").orderBy("search_rank")
    is_rejected = ~col("accepted")
    hit_summary = (
        candidates.withColumn(
            "shown",
            is_rejected & (count_if(is_rejected).over(running_window) <= PREVIEW_NAMES),
        )
        .groupBy("entry_id")
        .agg(
            count("*").alias("hits"),
            count_if(is_rejected).alias("rejected"),
            _collect_in_search_order(
                coalesce("name", "product_id"), col("shown")
            ).alias("rejected_names"),
        )
    )
    selected_by_entry = assigned.groupBy("entry_id").agg(
        _collect_in_search_order(col("product_id"), lit(True)).alias("chosen")
    )
    return (
        entries.join(hit_summary, "entry_id", "left")
        .join(selected_by_entry, "entry_id", "left")
        .selectExpr(
            "entry_id",
            "name as search",
            "coalesce(hits, 0) as hits",
            "coalesce(rejected, 0) as rejected",
            "coalesce(chosen, array()) as chosen_products",
            "coalesce(rejected_names, array()) as rejected_names",
            f"greatest(rejected - {PREVIEW_NAMES}, 0) as more_rejected",
        )
    )


def _with_catalogue_names(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    catalogue_names = catalogue.select(
        "product_id", null_if_empty("name").alias("catalogue_name")
    )
    joined = skew_join(products, catalogue_names, ["product_id"], "left")
    return joined.withColumn("name", coalesce("catalogue_name", "name", lit(""))).drop(
        "catalogue_name"
    )


def _collect_in_search_order(value: Column, condition: Column) -> Column:
    """Collect matching values into an array by search rank. It stays small, as a search has only a few pages."""
    return sort_array(
        collect_list(when(condition, struct("search_rank", value.alias("value"))))
    )["value"]
