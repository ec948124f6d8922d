"""Graph algorithms on edge tables with the columns ``src`` and ``dst``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pricetrail.operators.skew import skew_join
from pricetrail.workspace import stage

# Truncate lineage after this many steps to bound both the plan size and the recomputation after an executor loss.
_STEPS_PER_PLAN = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` with an edge to another node, labeled by an arbitrary member.

    Uses randomized contraction (Bögeholz, Brand and Todor): each node maps to the lowest-hash node among
    itself and its neighbors, and the edges are relabeled. Each iteration shrinks the graph by a constant factor,
    so even a long chain needs only O(log n) iterations.
    """
    edges = stage(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("dst", "src"))
        hashed = [
            struct(xxhash64(lit(len(mappings)), end), col(end).alias("node"))
            for end in ("src", "dst")
        ]
        mapping = stage(
            symmetric_edges.groupBy(col("src").alias("node")).agg(
                F.min(least(*hashed))["node"].alias("component")
            )
        )
        edges = stage(
            _normalize_edges(
                _remap_nodes(_remap_nodes(edges, "src", mapping), "dst", mapping)
            )
        )
        mappings.append(mapping)

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _remap_nodes(mapping, "component", components)
    return components


def compute_page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` after exactly ``iterations`` steps over edges with a ``weight``.

    Each step gives every node a uniform share of mass from teleportation and dangling nodes, which propagates
    along the edges for the remaining steps. A unit mass is therefore propagated once, then scaled at the end by
    coefficients that make the scores sum to 1. This avoids a global aggregation at every step.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    fraction = (damping * col("weight") / col("total")).alias("fraction")
    links = stage(
        skew_join(edges, out_weights, ["src"], "left").select(
            col("src").alias("node"), "dst", fraction
        )
    )

    node_mass = nodes.selectExpr("node", "0 as step", "1d as mass")
    staged, pending = [node_mass], []
    for step in range(1, iterations + 1):
        incoming = (
            skew_join(links, node_mass, ["node"])
            .groupBy("dst")
            .agg(expr("sum(mass * fraction) as mass"))
        )
        node_mass = incoming.selectExpr("dst as node", f"{step} as step", "mass")
        pending.append(node_mass)
        if len(pending) == _STEPS_PER_PLAN or step == iterations:
            staged.append(stage(reduce(DataFrame.union, pending)))
            node_mass = staged[-1].filter(f"step = {step}")
            pending = []
    all_steps = reduce(DataFrame.union, staged)

    mass_by_step = dict(all_steps.groupBy("step").sum("mass").collect())
    coefficients = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            coeff * mass_by_step.get(hops, 0)
            for hops, coeff in enumerate(coefficients, start=1)
        )
        coefficients.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1))
    return all_steps.groupBy("node").agg(
        F.sum(col("mass") * lit(coefficients)[col("step")]).alias("score")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return ordered.filter("src != dst").distinct()


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    return (
        skew_join(df, targets, [column], "left")
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )
