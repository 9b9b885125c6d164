"""Exact ridge regression on categorical factors.

Spark reduces the rows to the normal equations, which have one unknown per factor value. A small
system is solved directly, and a large one by conjugate gradients on the cluster.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize, delete_materialized

MAX_DIRECT_UNKNOWNS = 2000
RELATIVE_RESIDUAL = 1e-12


def _solve_directly(
    terms: DataFrame, gram_matrix: DataFrame, penalty: float
) -> DataFrame:
    table = terms.toArrow()
    matrix = penalty * np.eye(len(table))
    indices = terms.sparkSession.createDataFrame(
        pa.table({"term": table["term"], "row": np.arange(len(table))})
    )
    indexed = gram_matrix.join(F.broadcast(indices), "term").join(
        F.broadcast(indices.toDF("other", "column")), "other"
    )
    row_indices, col_indices, counts = (
        indexed.select("row", "column", "rows").toArrow().columns
    )
    np.add.at(
        matrix, (row_indices.to_numpy(), col_indices.to_numpy()), counts.to_numpy()
    )
    effects = np.linalg.solve(matrix, table["residual"].to_numpy())
    return terms.sparkSession.createDataFrame(
        table.append_column("effect", pa.array(effects))
    )


def _solve_iteratively(
    terms: DataFrame, gram_matrix: DataFrame, penalty: float
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients, storing each vector as a column of the state DataFrame."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned = residual / (F.col("row_count") + penalty)
    state = terms.withColumns({"effect": F.lit(0.0), "direction": preconditioned})
    error = initial_error = state.agg(F.sum(residual * preconditioned)).first()[0]
    stale_states = []
    while error > initial_error * RELATIVE_RESIDUAL**2:
        directions = state.select(F.col("term").alias("other"), "direction")
        products = join_lookup(
            gram_matrix, directions, ["other"], spread_by=["term"]
        ).groupBy("term")
        state = state.join(
            products.agg(F.sum(F.col("rows") * direction).alias("image")), "term"
        )
        state = materialize(state.withColumn("image", matvec + penalty * direction))
        delete_materialized(*stale_states)
        stale_states = [state]
        step_size = error / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        previous_error = error
        error = state.agg(F.sum(residual * preconditioned)).first()[0]
        state = state.withColumn(
            "direction", preconditioned + error / previous_error * direction
        ).drop("image")
    return state


def fit_additive_effects(
    df: DataFrame,
    factors: Sequence[str],
    target_col: str,
    penalty: float,
    max_direct_unknowns: int = MAX_DIRECT_UNKNOWNS,
) -> DataFrame:
    """Fit an additive model of the centred target, with one effect per value of the string ``factors``.

    The effects minimise the sum of squared errors plus an L2 term weighted by ``penalty``. The result has
    ``factor_name``, ``factor_value``, ``row_count`` and ``effect``.
    """
    group_totals = materialize(
        df.groupBy(*factors).agg(
            F.count("*").alias("rows"), F.sum(target_col).alias("total")
        )
    )
    mean = group_totals.agg(F.sum("total") / F.sum("rows")).scalar()
    exploded_terms = F.explode(
        F.array(
            *(
                F.struct(F.lit(f).alias("name"), F.col(f).alias("value"))
                for f in factors
            )
        )
    )
    centred = group_totals.withColumn("residual", F.col("total") - F.col("rows") * mean)
    terms = materialize(
        centred.withColumn("term", exploded_terms)
        .groupBy("term")
        .agg(F.sum("rows").alias("row_count"), F.sum("residual").alias("residual"))
    )
    gram_matrix = (
        group_totals.withColumn("term", exploded_terms)
        .withColumn("other", exploded_terms)
        .groupBy("term", "other")
        .agg(F.sum("rows").alias("rows"))
    )
    if terms.count() <= max_direct_unknowns:
        solution = _solve_directly(terms, gram_matrix, penalty)
    else:
        solution = _solve_iteratively(terms, materialize(gram_matrix), penalty)
    return solution.select(
        F.col("term.name").alias("factor_name"),
        F.col("term.value").alias("factor_value"),
        "row_count",
        "effect",
    )
