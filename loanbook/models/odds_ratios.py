"""Default odds ratios per segment, controlling for the other segment types.

This is a logistic regression on indicator variables with a unit L2 penalty on every coefficient,
including the intercept. Spark ML does not penalise the intercept, and its solver stops before rare
segments converge, so the fit uses Newton's method: Spark aggregates the gradient and Hessian over
loans grouped by segment values, producing one sum per pair of co-occurring coefficients.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.errors import LoanBookError
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.operators.joins import join_null_safe
from loanbook.operators.ordering import running_totals
from loanbook.operators.populations import matured_loans, outcome_counts
from loanbook.operators.segments import (
    SEGMENT_KEYS,
    aggregate_by_segment,
    segment_column,
    unpivot_segments,
)
from loanbook.storage.scratch import materialize

ODDS_SEGMENTS = ("grade", "term", "purpose", "dti_band", "income_band", "vintage")
_MAX_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-6


class _ObjectiveState(NamedTuple):
    """The penalised objective, gradient and Hessian at a given coefficient vector.

    The Hessian is represented by its ``diagonal`` and by ``times``, the Hessian-vector product.
    """

    objective: float
    gradient: np.ndarray
    diagonal: np.ndarray
    times: Callable[[np.ndarray], np.ndarray]


def adjusted_odds_ratios(
    loans: DataFrame, segment_types: Sequence[str] = ODDS_SEGMENTS
) -> DataFrame:
    """Compute odds ratios on matured loans, with each type's largest segment as the reference."""
    segment_cols = [segment_column(segment_type) for segment_type in segment_types]
    groups = materialize(
        matured_loans(loans).groupBy(*segment_cols).agg(*outcome_counts())
    )

    segment_sizes = aggregate_by_segment(
        groups, segment_types, {"loans": F.sum("loans")}
    )
    sort_key = F.struct(
        *alias_columns(
            fewer=-F.col("loans"),
            blank=F.isnull(SEGMENT_KEYS[1]),
            value=SEGMENT_KEYS[1],
        )
    )
    references = segment_sizes.groupBy("segment_type").agg(
        F.min(sort_key).alias("largest")
    )
    flagged = segment_sizes.join(references, "segment_type").select(
        *segment_sizes.columns, (sort_key == F.col("largest")).alias("is_reference")
    )
    is_estimated = ~F.col("is_reference")
    segments = materialize(
        running_totals(
            flagged, SEGMENT_KEYS, {"free": is_estimated.cast("int")}
        ).select(
            *flagged.columns,
            F.when(is_estimated, F.col("running_free"))
            .cast("int")
            .alias("coefficient"),
        )
    )

    # Coefficient 0 is the intercept, which applies to every group.
    terms = F.array_prepend(F.sort_array(F.collect_list("coefficient")), 0)
    coefficient_indices = segments.select(*SEGMENT_KEYS, "coefficient")
    design = materialize(
        join_null_safe(
            unpivot_segments(groups, segment_types), coefficient_indices, SEGMENT_KEYS
        )
        .groupBy(*groups.columns)
        .agg(terms.alias("terms"))
        .select("terms", "loans", "defaults")
    )
    objective_fn = partial(_evaluate_objective, design)
    coefficients = _minimize(
        objective_fn, size=segments.agg(F.count("coefficient")).first()[0] + 1
    )
    odds_ratio = F.exp(or_zero(F.lit(coefficients)[F.col("coefficient")]))
    return segments.withColumn("odds_ratio", odds_ratio).drop("coefficient")


def _minimize(
    objective_fn: Callable[[np.ndarray], _ObjectiveState], size: int
) -> np.ndarray:
    """Minimise the objective with Newton's method, halving any step that increases it."""
    coefficients = np.zeros(size)
    current = objective_fn(coefficients)
    step = _newton_step(current)
    for _ in range(_MAX_STEPS):
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step
        candidate = objective_fn(coefficients + step)
        if candidate.objective > current.objective * (1 + 1e-12):
            step = step / 2
        else:
            coefficients = coefficients + step
            current = candidate
            step = _newton_step(candidate)
    raise LoanBookError(f"the odds ratios did not settle within {_MAX_STEPS} steps")


def _aggregate_matrix_entries(design: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Sum the loss, gradient and Hessian terms per coefficient pair in one Spark aggregation."""
    weights = F.lit(coefficients)
    log_odds = F.col("log_odds")
    loans = F.col("loans")
    defaults = F.col("defaults")
    pd = 1 / (1 + F.exp(-log_odds))
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    contributions = {
        "loss": loans * softplus - defaults * log_odds,
        "slope": loans * pd - defaults,
        "curvature": loans * pd * (1 - pd),
    }
    return (
        design.withColumn(
            "log_odds",
            F.aggregate("terms", F.lit(0.0), lambda acc, i: acc + weights[i]),
        )
        .select("terms", *alias_columns(contributions))
        .withColumn("row", F.explode("terms"))
        .withColumn("column", F.explode("terms"))
        .groupBy("row", "column")
        .agg(*[F.sum(name).alias(name) for name in contributions])
    )


def _evaluate_objective(design: DataFrame, coefficients: np.ndarray) -> _ObjectiveState:
    """Evaluate the penalised objective and its derivatives at ``coefficients``.

    The sparse matrix collected to the driver scales with the number of segments, not loans.
    """
    entries = _aggregate_matrix_entries(design, coefficients).toArrow()
    entries = entries.sort_by([("row", "ascending"), ("column", "ascending")])
    rows, columns, loss, gradient, hessian = (
        column.to_numpy() for column in entries.columns
    )

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(coefficients))

    return _ObjectiveState(
        objective=loss[(rows == 0) & (columns == 0)].sum()
        + coefficients @ coefficients / 2,
        gradient=sum_by_row(gradient * (columns == 0)) + coefficients,
        diagonal=sum_by_row(hessian * (columns == rows)) + 1,
        times=lambda vector: vector + sum_by_row(hessian * vector[columns]),
    )


def _newton_step(state: _ObjectiveState) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    size = len(state.gradient)
    diagonal = state.diagonal
    step, residual = np.zeros(size), -state.gradient
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(10 * size):
        if norm_sq <= initial_norm_sq * 1e-26:
            break
        hessian_product = state.times(direction)
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + direction * norm_sq / previous_norm_sq
    return step
