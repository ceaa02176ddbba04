"""Loan and expected loss movements between the source extract and the latest snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import share_of, sum_if
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.rates import expected_loss, stressed_pd
from loanbook.operators.populations import is_open
from loanbook.operators.scenarios import explode_scenarios
from loanbook.operators.versions import typed_versions, version_order
from loanbook.policy import DEFAULT, STANDARD_POLICY, Policy, Scenario

_SNAPSHOTS = ("opening", "closing")


def expected_loss_bridge(
    versions: DataFrame,
    benchmark: DataFrame,
    scenarios: Sequence[Scenario],
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return opening and closing exposure and expected loss by scenario and movement type.

    Benchmarks are held fixed, so the movements explain the whole change.
    """
    pools = _pool_by_opening_and_closing_state(versions, policy)
    for snapshot in _SNAPSHOTS:
        rates = F.struct(*alias_columns(pd="benchmark_pd", lgd="benchmark_lgd"))
        lookup = benchmark.select(
            *alias_columns({f"{snapshot}_grade": "grade", f"{snapshot}_rates": rates})
        )
        pools = pools.join(lookup, f"{snapshot}_grade", "left")

    exposures, losses = {}, {}
    for snapshot in _SNAPSHOTS:
        rates = F.col(f"{snapshot}_rates")
        balance = F.col(f"{snapshot}_balance")
        is_default = F.col(f"{snapshot}_status").isin(*policy.default_statuses)
        pd = stressed_pd(rates["pd"], "pd_multiplier", is_default)
        loss = expected_loss(balance, pd, rates["lgd"])
        exposures[f"{snapshot}_exposure"] = or_zero(
            sum_if(_is_scored(snapshot), balance)
        )
        losses[f"{snapshot}_expected_loss"] = or_zero(
            sum_if(_is_scored(snapshot), loss)
        )

    scored = pools.filter(_is_scored("opening") | _is_scored("closing"))
    return (
        explode_scenarios(scored, scenarios)
        .groupBy("scenario_key", _classify_movement(policy).alias("movement"))
        .agg(
            F.sum("loans").alias("loans"),
            *alias_columns(exposures),
            *alias_columns(losses),
        )
    )


def grade_migration(versions: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return open loans' grade transitions to the latest snapshot, by count and opening balance.

    ``to_grade`` is null unless the ``outcome`` is ``open``. A loan that no longer has a grade or a
    balance, but is neither charged off nor repaid, is classified as ``other_exit``.
    """
    closing_status = F.col("closing_status")
    outcome = (
        F.when(F.col("closing_grade").isNotNull(), "open")
        .when(closing_status.isin(*policy.charged_off_statuses), "charged_off")
        .when(closing_status.isin(*policy.non_default_statuses), "repaid")
        .otherwise("other_exit")
    )
    shares = {
        "loan_share": share_of("loans", "from_grade"),
        "exposure_share": share_of("opening_exposure", "from_grade"),
    }
    return (
        _pool_by_opening_and_closing_state(versions, policy)
        .dropna(subset="opening_grade")
        .groupBy(
            *alias_columns(
                from_grade="opening_grade", outcome=outcome, to_grade="closing_grade"
            )
        )
        .agg(
            *alias_columns(
                loans=F.sum("loans"), opening_exposure=F.sum("opening_balance")
            )
        )
        .withColumns(shares)
    )


def _pool_by_opening_and_closing_state(
    versions: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate loans by status and grade in both snapshots; grade is null unless open."""
    fields = ("loan_status", "grade", "outstanding_principal", "is_open_book")
    loan_state = F.struct(
        *alias_columns(
            status="loan_status",
            grade=F.when(is_open(), F.col("grade")),
            balance=F.when(is_open(), F.col("outstanding_principal")),
        )
    )
    on_or_before_opening = F.col("as_of_date") <= policy.source_observation_date
    loans = typed_versions(versions, fields, policy).groupBy("loan_id")
    loans = loans.agg(
        F.max_by(loan_state, F.when(on_or_before_opening, version_order())).alias(
            "opening"
        ),
        F.max_by(loan_state, version_order()).alias("closing"),
    )
    keys = {
        f"{snapshot}_{field}": f"{snapshot}.{field}"
        for snapshot in _SNAPSHOTS
        for field in ("status", "grade")
    }
    balances = {
        f"{snapshot}_balance": F.sum(f"{snapshot}.balance") for snapshot in _SNAPSHOTS
    }
    return loans.groupBy(*alias_columns(keys)).agg(
        *alias_columns(balances, loans=F.count("*"))
    )


def _is_scored(snapshot: str) -> Column:
    return F.col(f"{snapshot}_rates").isNotNull()


def _classify_movement(policy: Policy) -> Column:
    """Return the movement type of the first matching condition."""
    opening_status = F.col("opening_status")
    closing_status = F.col("closing_status")
    return (
        F.when(~_is_scored("opening"), "entered")
        .when(closing_status.isin(*policy.charged_off_statuses), "charged_off")
        .when(closing_status.isin(*policy.non_default_statuses), "repaid")
        .when(~_is_scored("closing"), "other_exit")
        .when((closing_status == DEFAULT) & (opening_status != DEFAULT), "defaulted")
        .when((opening_status == DEFAULT) & (closing_status != DEFAULT), "cured")
        .when(F.col("opening_grade") != F.col("closing_grade"), "regraded")
        .otherwise("stayed")
    )
