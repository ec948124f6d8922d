"""Sample a corpus to target weights by allocating a token budget over a domain, language and source hierarchy.

Each node splits its budget among its children by weight. A child with too few tokens is capped at its capacity, and
the shortfall is redistributed to its siblings; only what they cannot cover goes to the parent's siblings. Each leaf
then samples its documents epoch by epoch, in a different order per epoch, until its budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from pricetrail.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    MAX_DOC_ID,
    document_key,
    lookup_join,
    once,
    pack_rows,
    text_or_empty,
    unpack_rows,
    split_words,
)
from pricetrail.operators.skew import skew_join
from pricetrail.workspace import stage

LEVELS = ["domain", "lang", "source"]
ANY = "*"

# Weights are scaled to integer billionths so that budgets are computed with exact integer arithmetic.
_WEIGHT_UNITS = 10**9


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a corpus mixture.

    The total budget is ``tokens`` if set, otherwise a ``share`` of the corpus. Each document is used at most
    ``max_epochs`` times.

    ``weights`` maps node paths to weights relative to their siblings: ``("news",)``, ``("news", "de")``, or
    ``(ANY, "de")`` for German in every domain. The last matching path takes precedence, and the default weight is 1.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    share: float = 1.0
    tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                *self.weights.values(),
                self.share,
                self.tokens or 0,
                self.max_epochs - 1,
            )
            < 0
        ):
            raise ValueError(
                "Weights and budgets can't be negative, and there must be at least one epoch."
            )
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(
                f"A weight's path is a tuple of up to {len(LEVELS)} names: {', '.join(LEVELS)}."
            )


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    domain: Column | None = None,
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return one row each time a document is sampled, with its ``domain``, ``n_tokens`` and 0-based ``epoch``.

    ``domain`` defaults to the column of that name, and ``n_tokens`` to the word count. Documents are never truncated,
    so a leaf may exceed its budget by less than the size of its last document. A null domain, language or source is
    treated as a regular node. Rows without tokens, such as null and empty texts, are never sampled. Rows with the same
    id and text all count towards the budget and are sampled together; null ids are treated like any other id. Other
    columns are preserved unless an output column has the same name.
    """
    domain = col("domain") if domain is None else domain
    n_tokens = size(split_words(text_or_empty())) if n_tokens is None else n_tokens
    token_count = once(n_tokens.cast("long")).alias("n_tokens")
    packed = pack_rows(
        docs, domain.alias("domain"), *LEVELS[1:], *document_key(), token_count
    ).filter("n_tokens > 0")
    doc_sizes = stage(packed.drop("row"))
    leaves = stage(
        doc_sizes.groupBy(*LEVELS).agg(
            F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
        )
    )
    sampling_plans = skew_join(
        leaves, allocate_leaf_budgets(leaves, mixture), LEVELS
    ).selectExpr(
        *LEVELS,
        "documents",
        "int(budget div tokens) as whole_epochs",
        "budget % tokens as wanted",
    )
    sampling_plans = stage(sampling_plans)

    sampling_key = shiftrightunsigned(
        xxhash64(lit(mixture.seed), "whole_epochs", *DOCUMENT_KEY_COLUMNS), 1
    )
    cutoffs = _find_sampling_cutoffs(
        lookup_join(doc_sizes, sampling_plans.filter("wanted > 0"), LEVELS).withColumn(
            "draw", sampling_key
        )
    )
    n_epochs = col("whole_epochs") + (sampling_key <= col("last_draw")).eqNullSafe(
        True
    ).cast("int")
    sampled = lookup_join(
        packed, skew_join(sampling_plans, cutoffs, LEVELS, "left"), LEVELS, "left"
    ).withColumn("epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1))))
    return unpack_rows(
        sampled, **{name: col(name) for name in ("domain", "n_tokens", "epoch")}
    )


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate a ``budget`` to each eligible leaf, given its available ``tokens``.

    Budgets sum exactly to the mixture's total, or to the available capacity if that is lower. Leaves with a zero
    weight anywhere on their path are excluded.
    """
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    weights = [_node_weight(mixture, depth) for depth in range(1, len(LEVELS) + 1)]
    eligible_leaves = leaves.filter(least(*weights, "tokens") > 0)

    budgets = None
    for depth, weight in enumerate(weights):
        parent_keys = LEVELS[:depth]
        node_keys = LEVELS[: depth + 1]
        nodes = eligible_leaves.groupBy(*node_keys).agg(
            (F.sum("tokens") * mixture.max_epochs).alias("capacity")
        )
        with_parent_budget = (
            skew_join(nodes, budgets, parent_keys, "left")
            if parent_keys
            else nodes.withColumn("budget", lit(total_budget))
        )
        budgets = _allocate_child_budgets(
            with_parent_budget.withColumn("weight", weight), parent_keys
        ).select(*node_keys, "budget")
    return budgets


def _node_weight(mixture: Mixture, depth: int) -> Column:
    weight = lit(_WEIGHT_UNITS)
    for path, value in mixture.weights.items():
        if len(path) == depth:
            conditions = [
                col(level).eqNullSafe(name)
                for level, name in zip(LEVELS, path)
                if name != ANY
            ]
            weight = when(
                reduce(and_, conditions, lit(True)), round(value * _WEIGHT_UNITS)
            ).otherwise(weight)
    return weight.cast("decimal(28,0)")


def _allocate_child_budgets(nodes: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """Replace the parent's ``budget`` with each child's allocation. The windows process only one row per child.

    Children are ordered by capacity-to-weight ratio, and those that saturate are allocated their full ``capacity``.
    The others split the remaining budget by ``weight``. Rounding their running total keeps the sum exact.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    saturation_window = sibling_window.orderBy(
        col("capacity") / col("weight").cast("double"), LEVELS[len(parent_keys)]
    )
    capacity = col("capacity")
    weight = col("weight")

    remaining_budget = (
        col("budget") - F.sum(capacity).over(saturation_window) + capacity
    )
    remaining_weight = (
        F.sum(weight).over(sibling_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    nodes = nodes.withColumn(
        "runs_dry", capacity * remaining_weight <= remaining_budget * weight
    )

    unsaturated_weight = expr("if(runs_dry, 0, weight)")
    window_totals = {
        "rest": col("budget")
        - F.sum(expr("if(runs_dry, capacity, 0)")).over(sibling_window),
        "so_far": F.sum(unsaturated_weight).over(saturation_window),
        "in_all": F.sum(unsaturated_weight).over(sibling_window),
    }
    allocation_sql = "if(runs_dry, capacity, rest * so_far div in_all - rest * (so_far - weight) div in_all)"
    return nodes.withColumns(window_totals).withColumn("budget", expr(allocation_sql))


def _find_sampling_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find the sampling key cutoff (``last_draw``) at which each leaf's partial epoch reaches ``wanted`` tokens.

    To avoid sorting a whole leaf, its n documents are aggregated into sqrt(n) range buckets by sampling key, and only
    the bucket containing the cutoff is searched.
    """
    bucketed = candidates.withColumn(
        "range", expr(f"draw div ({MAX_DOC_ID} div ceil(sqrt(documents)))")
    )
    cutoff_bucket_rows = lookup_join(
        bucketed.drop("wanted"),
        _find_cumulative_cutoff(bucketed, "range"),
        [*LEVELS, "range"],
    )
    return _find_cumulative_cutoff(cutoff_bucket_rows, "draw").select(
        *LEVELS, col("draw").alias("last_draw")
    )


def _find_cumulative_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Find the ``order_column`` value at which each leaf's cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    token_totals = df.groupBy(*LEVELS, "wanted", order_column).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order_column)
    ) - col("n_tokens")
    remaining_budgets = token_totals.withColumn(
        "wanted", col("wanted") - preceding_tokens
    )
    return remaining_budgets.filter("wanted between 1 and n_tokens").select(
        *LEVELS, order_column, "wanted"
    )
