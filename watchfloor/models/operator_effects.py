"""Operator false-alarm rates, adjusted for the mix of cameras each operator handled.

The model is ``is_false = mean + camera effect + operator effect``, fitted by ridge regression. Camera
effects are eliminated from the normal equations, and the reduced system for the operators is solved by
preconditioned conjugate gradients in the single-reduction form of Chronopoulos and Gear. All vectors are
DataFrames and only three scalars are collected per iteration, so it scales to many cameras and operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, lit

from watchfloor.operators.frames import (
    BROADCAST_ROWS,
    no_broadcast,
    scalar_aggregate,
    stack,
)
from watchfloor.schemas import FALSE_ALARM
from watchfloor.sources.workspace import materialize, materialize_as_table

_MAX_ITERATIONS = 1000


def adjusted_operator_rates(
    dispositions: DataFrame,
    alarms: DataFrame,
    penalty: float = 20.0,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return each operator's raw false-alarm rate and their estimated rate on an average camera.

    Every adjusted rate is within ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError(
            f"the penalty must be positive for the fit to be unique, got {penalty}"
        )
    counts = materialize(
        dispositions.join(no_broadcast(alarms), "alarm_id")
        .groupBy("camera_id", "operator_id")
        .agg(
            count("*").alias("judged"),
            count_if(col("outcome") == FALSE_ALARM).alias("called_false"),
        )
    )
    overall_rate = scalar_aggregate(counts, F.sum("called_false") / F.sum("judged"))
    centred_counts = counts.withColumn(
        "excess", col("called_false") - overall_rate * col("judged")
    )
    camera_stats = centred_counts.groupBy("camera_id").agg(
        (F.sum("judged") + penalty).alias("camera_weight"),
        F.sum("excess").alias("camera_excess"),
    )
    share = col("judged") / col("camera_weight")
    pair_stats = materialize(
        centred_counts.join(camera_stats, "camera_id").withColumn("share", share)
    )
    operator_stats = pair_stats.groupBy("operator_id").agg(
        F.sum("judged").alias("disposition_count"),
        (F.sum("called_false") / F.sum("judged")).alias("raw_rate"),
        F.sum(col("excess") - col("share") * col("camera_excess")).alias("residual"),
    )
    rates = _solve_operator_effects(
        pair_stats, operator_stats, penalty, tolerance
    ).withColumn("adjusted_rate", overall_rate + col("effect"))
    return rates.select("operator_id", "disposition_count", "raw_rate", "adjusted_rate")


def _solve_operator_effects(
    pair_stats: DataFrame, operator_stats: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each operator's ``effect``, starting from the ``residual`` of an all-zero initial guess."""
    residual = col("residual")
    precond_residual = col("trial")
    precond_matvec = col("trial_image")
    state = operator_stats.withColumns(
        {name: lit(0.0) for name in ("effect", "direction", "direction_image")}
    )
    # Broadcast the camera and operator vectors when they are small, to avoid shuffling the camera-operator pairs.
    can_broadcast = (
        max(
            pair_stats.agg(
                count_distinct("camera_id"), count_distinct("operator_id")
            ).first()
        )
        <= BROADCAST_ROWS
    )
    maybe_broadcast = broadcast if can_broadcast else lambda vector: vector
    prev_sq_norm = step_size = None
    for _ in range(_MAX_ITERATIONS):
        state = state.withColumn(
            "trial", residual / (col("disposition_count") + penalty)
        )
        state = materialize_as_table(
            _with_matvec_product(state, pair_stats, maybe_broadcast)
        )
        sq_norm, curvature, max_residual = state.agg(
            F.sum(residual * precond_residual),
            F.sum(precond_matvec * precond_residual),
            F.max(F.abs(residual)),
        ).first()
        # Each row of the system is diagonally dominant by at least the penalty, which bounds the error.
        if max_residual is None or max_residual <= tolerance * penalty:
            return state
        beta = sq_norm / prev_sq_norm if prev_sq_norm else 0.0
        step_size = sq_norm / (
            curvature - beta * sq_norm / step_size if step_size else curvature
        )
        prev_sq_norm = sq_norm
        state = state.withColumns(
            {
                "direction": precond_residual + beta * col("direction"),
                "direction_image": precond_matvec + beta * col("direction_image"),
            }
        ).withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": residual - step_size * col("direction_image"),
            }
        )
    raise ArithmeticError(
        f"the operator effects did not converge in {_MAX_ITERATIONS} steps"
    )


def _with_matvec_product(
    state: DataFrame,
    pair_stats: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``trial_image``, the system matrix times ``trial``: the diagonal term minus the camera correction."""
    camera_terms = (
        pair_stats.join(
            maybe_broadcast(state.select("operator_id", "trial")), "operator_id"
        )
        .groupBy("camera_id")
        .agg(F.sum(col("share") * col("trial")).alias("absorbed"))
    )
    correction_terms = pair_stats.join(
        maybe_broadcast(camera_terms), "camera_id"
    ).select("operator_id", (-col("judged") * col("absorbed")).alias("trial_image"))
    # A single aggregation sums each operator's terms and preserves the other state columns.
    terms = stack([state.withColumn("trial_image", col("residual")), correction_terms])
    return terms.groupBy("operator_id").agg(
        *(F.sum(name).alias(name) for name in terms.drop("operator_id").columns)
    )
