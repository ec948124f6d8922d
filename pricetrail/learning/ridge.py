"""Ridge regression on sparse features. Coefficients stay in a DataFrame to scale to any number of features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
)

from pricetrail.operators.skew import skew_join
from pricetrail.workspace import stage

# The preconditioner scales down steps for features much more frequent than this, which would otherwise dominate.
_COMMON = 30.0


def fit_trait_weights(
    examples: DataFrame, l2_penalty: float = 0.1, max_iter: int = 12
) -> DataFrame:
    """Regress ``label`` on ``traits``, weighted by ``weight``, and return each ``trait``'s coefficient as ``effect``.

    Uses preconditioned conjugate gradient, where ``pace`` is the preconditioner and ``pull`` is the residual. Each
    iteration joins the examples once and aggregates them twice, and only four sums are collected to the driver.
    """
    indexed_df = examples.withColumn("example", monotonically_increasing_id())
    design_matrix = stage(
        indexed_df.select(
            "example",
            "label",
            "weight",
            explode(array_distinct("traits")).alias("trait"),
        )
    )
    state = design_matrix.groupBy("trait").agg(
        expr(f"1 / (sum(weight) + {_COMMON}d) as pace"),
        expr("0d as effect"),
        expr("sum(weight * label) as pull"),
    )
    state = state.withColumn("direction", expr("pace * pull"))
    for _ in range(max_iter):
        state = stage(_with_hessian_vector_product(design_matrix, state, l2_penalty))
        residual_norm_sq, curvature, cross_term, hvp_norm_sq = state.selectExpr(
            "sum(pace * pull * pull)",
            "sum(direction * bend)",
            "sum(pace * pull * bend)",
            "sum(pace * bend * bend)",
        ).first()
        if not (residual_norm_sq and curvature):
            break
        step_size = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * step_size * cross_term + step_size**2 * hvp_norm_sq
        ) / residual_norm_sq
        residual = col("pull") - step_size * col("bend")
        state = state.select(
            "trait",
            "pace",
            (col("effect") + step_size * col("direction")).alias("effect"),
            residual.alias("pull"),
            (col("pace") * residual + beta * col("direction")).alias("direction"),
        )
    return state.select("trait", "effect")


def _with_hessian_vector_product(
    design_matrix: DataFrame, state: DataFrame, l2_penalty: float
) -> DataFrame:
    """Add ``bend``, the product of the regularized Hessian and the search ``direction``."""
    hvp_df = (
        skew_join(design_matrix, state.select("trait", "direction"), ["trait"], "left")
        .groupBy("example")
        .agg(
            expr("sum(weight * direction) as moved"),
            collect_list("trait").alias("traits"),
        )
        .select(explode("traits").alias("trait"), "moved")
        .groupBy("trait")
        .agg(F.sum("moved").alias("bend"))
    )
    return state.join(hvp_df, "trait").withColumn(
        "bend", col("bend") + l2_penalty * col("direction")
    )
