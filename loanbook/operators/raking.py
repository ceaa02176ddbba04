"""Reweight the historical default rate to the open book's mix by iterative proportional fitting.

Loans with the same grade, term and debt-to-income (DTI) band share a weight, the product of one
factor per dimension. A grade's factor depends only on its own eight cells, so grades stay
distributed regardless of cardinality. Each iteration collects only eight totals to the driver to
update the term and band factors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total_over
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.rates import safe_rate
from loanbook.operators.populations import is_matured, is_open
from loanbook.storage.scratch import materialize

MARGINS = ["grade", "term_months", "dti_band"]


def raked_default_rate(loans: DataFrame, max_iterations: int = 50) -> DataFrame:
    """Weight matured loans to match the open book's marginal counts by grade, term and DTI band.

    Open loans in a category with no matured loans are excluded from the targets.
    """
    counts = alias_columns(
        loans=F.count_if(is_matured()),
        defaults=F.count_if(is_matured() & F.col("is_default_strict")),
        open_loans=F.count_if(is_open()),
    )
    cells = (
        loans.dropna(subset=["grade", "term_months", "dti"])
        .groupBy(*MARGINS)
        .agg(*counts)
    )
    cells = materialize(
        cells.withColumn("known", total_over("loans", "grade") > 0).filter("known")
    )
    matured_categories = cells.filter("loans > 0").agg(
        *[F.collect_set(name) for name in MARGINS[1:]]
    )
    terms, bands = map(sorted, matured_categories.first())
    term_index = (
        F.array_position(F.lit(terms).cast("array<int>"), F.col("term_months")) - 1
    )
    band_index = (
        F.array_position(F.lit(bands).cast("array<string>"), F.col("dti_band")) - 1
    )
    cell = F.struct(
        (term_index * len(bands) + band_index).alias("cell"),
        *MARGINS[1:],
        "loans",
        "defaults"
    )
    grades = cells.filter(F.least(term_index, band_index) >= 0).groupBy("grade")
    grades = materialize(
        grades.agg(
            *alias_columns(target=F.sum("open_loans"), cells=F.collect_list(cell))
        )
    )

    def collect_totals(df: DataFrame, cell_index: Column, value: Column) -> np.ndarray:
        totals = np.zeros((len(terms), len(bands)))
        for index, total in df.groupBy(cell_index).agg(F.sum(value)).collect():
            totals.flat[index] = total
        return totals

    targets = collect_totals(
        cells.filter(F.least(term_index, band_index) >= 0),
        cell["cell"],
        F.col("open_loans"),
    )
    prev_factors = factors = np.ones(targets.shape)
    for _ in range(max_iterations):
        prev_factors = factors
        weighted_cells = _reweight_cells(grades, factors, factors)
        weighted_counts = collect_totals(
            weighted_cells, F.col("cell"), F.col("weight") * F.col("loans")
        )
        for axis in (1, 0):
            target_margin, margin = (
                matrix.sum(axis, keepdims=True) for matrix in (targets, weighted_counts)
            )
            scale = np.divide(
                target_margin, margin, out=np.zeros_like(margin), where=margin > 0
            )
            factors, weighted_counts = factors * scale, weighted_counts * scale
        # Stop on convergence; further iterations would differ only by rounding error.
        if np.allclose(factors, prev_factors, rtol=1e-13, atol=0):
            break

    matured_cells = (
        _reweight_cells(grades, prev_factors, factors).filter("loans > 0").drop("cell")
    )
    totals = [F.sum(F.col("weight") * F.col(name)) for name in ("defaults", "loans")]
    rate = matured_cells.agg(safe_rate(*totals)).first()[0]
    return matured_cells.withColumn("raked_default_rate", F.lit(rate).cast("double"))


def _reweight_cells(
    grades: DataFrame, prev_factors: np.ndarray, factors: np.ndarray
) -> DataFrame:
    """Scale each grade to its target using ``prev_factors``, then weight cells by ``factors``."""

    def add_weighted_count(acc: Column, cell: Column) -> Column:
        return acc + cell["loans"] * F.lit(prev_factors.ravel())[cell["cell"]]

    scale = or_zero(
        safe_rate("target", F.aggregate("cells", F.lit(0.0), add_weighted_count))
    )
    weight = F.col("scale") * F.lit(factors.ravel())[F.col("cell")]
    cells = grades.withColumn("scale", scale).select(
        "grade", "scale", F.inline("cells")
    )
    return cells.withColumn("weight", weight).drop("scale")
