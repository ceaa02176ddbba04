"""Monthly open-book snapshots, status transitions and roll rates from the servicing feed."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import share_of, sum_if
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.dates import calendar_months
from loanbook.functions.rates import safe_rate
from loanbook.operators.populations import is_graded, is_open
from loanbook.operators.versions import latest_versions, typed_versions
from loanbook.policy import DEFAULT, STANDARD_POLICY, Policy

TRACKED_SNAPSHOTS = 10
_BALANCE = "outstanding_principal"
_PROJECTION_SCHEMA = (
    "grade string, origin int, observed_moves long, "
    "charge_off_12m double, charge_off_36m double, charge_off_ever double"
)


def _first_snapshot_month(policy: Policy) -> Column:
    return F.lit(policy.source_observation_date.replace(day=1))


def _aggregate_open_intervals(
    versions: DataFrame, policy: Policy, num_snapshots: int
) -> DataFrame:
    """Aggregate open loan versions by validity interval, then explode into monthly snapshots.

    Snapshots are indexed from 0. A version is valid for ``[since, until)``, after which the loan
    has ``next_status``. Individual loans are never duplicated per month, and the window receives
    at most one version per loan and snapshot. Closed versions in the first snapshot neither start
    nor end an open interval, so most of a mature portfolio is filtered out before the window.
    """
    fields = ("grade", "loan_status", _BALANCE, "is_open_book")
    day_before = F.date_sub("as_of_date", 1)
    valid_from = F.greatest(
        calendar_months(_first_snapshot_month(policy), day_before) + 1, F.lit(0)
    )
    indexed = typed_versions(versions, fields, policy).withColumn("since", valid_from)
    loan_window = Window.partitionBy("loan_id").orderBy("since")
    lead_cols = {
        "until": F.lead("since", default=num_snapshots).over(loan_window),
        "next_status": F.lead("loan_status").over(loan_window),
    }
    return (
        latest_versions(indexed.where(F.col("since") < num_snapshots), per=["since"])
        .where(is_open() | (F.col("since") > 0))
        .withColumns(lead_cols)
        .where(is_open())
        .groupBy("since", "until", "grade", "loan_status", "next_status")
        .agg(*alias_columns(loans=F.count("*"), exposure=F.sum(_BALANCE)))
        .withColumn("book", F.explode(F.sequence("since", F.col("until") - 1)))
        .withColumn("book_date", F.add_months(_first_snapshot_month(policy), "book"))
    )


def open_book_by_month(
    versions: DataFrame,
    policy: Policy = STANDARD_POLICY,
    num_snapshots: int = TRACKED_SNAPSHOTS,
) -> DataFrame:
    """Compute month-start open exposure and delinquency by grade, from the extract month onward."""
    status = F.col("loan_status")
    delinquent_exposure = or_zero(
        sum_if(status.isin(*policy.delinquent_statuses), "exposure")
    )
    measures = alias_columns(
        loans=F.sum("loans"),
        outstanding_exposure=F.sum("exposure"),
        delinquent_exposure=delinquent_exposure,
        default_exposure=or_zero(sum_if(status == DEFAULT, "exposure")),
        delinquent_exposure_rate=safe_rate(delinquent_exposure, F.sum("exposure")),
    )
    return (
        _aggregate_open_intervals(versions, policy, num_snapshots)
        .groupBy("book_date", "grade")
        .agg(*measures)
    )


def monthly_transitions(
    versions: DataFrame,
    policy: Policy = STANDARD_POLICY,
    num_snapshots: int = TRACKED_SNAPSHOTS,
) -> DataFrame:
    """Return subtotals of open loans by month, grade, starting status and next month's status."""
    is_interval_end = F.col("book") + 1 == F.col("until")
    to_status = F.when(is_interval_end, F.col("next_status")).otherwise(
        F.col("loan_status")
    )
    transition_cols = alias_columns(
        month_start="book_date", from_status="loan_status", to_status=to_status
    )
    snapshots = _aggregate_open_intervals(versions, policy, num_snapshots).where(
        F.col("book") + 1 < num_snapshots
    )
    return snapshots.select(*transition_cols, "grade", "loans", "exposure")


def status_roll_rates(transitions: DataFrame) -> DataFrame:
    """Compute monthly roll rates between statuses, by loan count and by exposure."""
    origin_keys = ("month_start", "from_status")
    rates = {
        "roll_rate": share_of("loans", *origin_keys),
        "exposure_roll_rate": share_of("exposure", *origin_keys),
    }
    totals = alias_columns(loans=F.sum("loans"), exposure=F.sum("exposure"))
    return (
        transitions.groupBy(*origin_keys, "to_status").agg(*totals).withColumns(rates)
    )


def roll_rate_lifetime_charge_off(
    transitions: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Project charge-off probabilities with a Markov chain of each grade's pooled transitions.

    Charge-off and repayment are absorbing states. Each pandas group holds only one grade's
    transition matrix, so its size is bounded by the number of open statuses.
    """
    statuses = list(dict.fromkeys(policy.open_statuses))
    charged_off_state = len(statuses)
    repaid_state = len(statuses) + 1

    def get_state_index(status_col: str) -> Column:
        return (F.array_position(F.lit(statuses), F.col(status_col)) - 1).cast("int")

    target_state = (
        F.when(F.col("to_status").isin(*policy.charged_off_statuses), charged_off_state)
        .when(F.col("to_status").isin(*policy.non_default_statuses), repaid_state)
        .otherwise(get_state_index("to_status"))
    )

    def project_charge_off(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((repaid_state + 1, repaid_state + 1), dtype=np.int64)
        counts[pdf["origin"], pdf["target"]] = pdf["moves"]
        origins = np.unique(pdf["origin"])
        probabilities = _absorption_probabilities(
            counts, charged_off_state, horizons=(12, 36)
        )[:, origins]
        columns = dict(
            zip(("charge_off_12m", "charge_off_36m", "charge_off_ever"), probabilities)
        )
        return pd.DataFrame(columns).assign(
            grade=pdf["grade"].iloc[0],
            origin=origins,
            observed_moves=counts[origins].sum(1),
        )

    return (
        transitions.withColumns(
            {"origin": get_state_index("from_status"), "target": target_state}
        )
        .where(is_graded() & (F.col("target") >= 0))
        .groupBy("grade", "origin", "target")
        .agg(F.sum("loans").alias("moves"))
        .groupBy("grade")
        .applyInPandas(project_charge_off, _PROJECTION_SCHEMA)
        .withColumn("origin", F.lit(statuses)[F.col("origin")])
        .withColumnRenamed("origin", "from_status")
    )


def _absorption_probabilities(
    counts: np.ndarray, target: int, horizons: Sequence[int]
) -> np.ndarray:
    """Return each state's probability of reaching ``target`` within each horizon and eventually.

    States with no observed transitions are treated as absorbing.
    """
    num_states = len(counts)
    counts = counts + np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    horizon_probs = [
        np.linalg.matrix_power(transition_matrix, horizon)[:, target]
        for horizon in horizons
    ]

    # Exclude states that cannot reach the target so the linear system is nonsingular.
    reaches_target = (
        np.linalg.matrix_power((counts > 0).astype(float), num_states)[:, target] > 0
    )
    reaches_target[target] = False
    transient_matrix = transition_matrix[np.ix_(reaches_target, reaches_target)]
    lifetime_probs = np.zeros(num_states)
    lifetime_probs[reaches_target] = np.linalg.solve(
        np.eye(len(transient_matrix)) - transient_matrix,
        transition_matrix[reaches_target, target],
    )
    return np.maximum.accumulate(np.clip([*horizon_probs, lifetime_probs], 0, 1))
