"""User-saved what-if scenarios, each with its own PD multiplier, LGD and scope."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.parsing import blank_to_null
from loanbook.functions.rates import expected_loss, safe_rate, stressed_pd
from loanbook.operators.expected_loss import aggregate_open_pools
from loanbook.operators.joins import broadcast_if_small, join_null_safe

MAX_PD_MULTIPLIER = 10
SCOPE_COLUMNS = ("grade", "addr_state")
_SAVED_FIELDS = ("request_id", "scenario_name", *SCOPE_COLUMNS, "pd_multiplier", "lgd")


def rejection_reason() -> Column:
    """Return ``bad_multiplier`` or ``bad_lgd`` for an out-of-range request, or null if valid."""
    multiplier = or_zero("pd_multiplier")
    bad_multiplier = ~((multiplier > 0) & (multiplier <= MAX_PD_MULTIPLIER))
    return F.when(bad_multiplier, "bad_multiplier").when(
        ~F.col("lgd").between(0, 1), "bad_lgd"
    )


def normalize_scope(requests: DataFrame) -> DataFrame:
    """Normalize grade and state to match the loan data. Blanks become null, which is a wildcard."""
    return requests.withColumns(
        {name: F.upper(blank_to_null(name)) for name in SCOPE_COLUMNS}
    )


def to_revision_summaries(requests: DataFrame) -> DataFrame:
    """Convert each request to a single-request revision summary. Expects deduplicated input."""
    is_valid = rejection_reason().isNull()
    return normalize_scope(requests).select(
        "scenario_id",
        F.when(is_valid, F.struct("submitted_at", *_SAVED_FIELDS)).alias("latest"),
        is_valid.cast("long").alias("revisions"),
        (~is_valid).cast("long").alias("rejected"),
    )


def merge_revisions(summaries: DataFrame) -> DataFrame:
    """Merge revision summaries per scenario. The result is independent of order and batching."""
    return summaries.groupBy("scenario_id").agg(
        *alias_columns(
            latest=F.max("latest"),
            revisions=F.sum("revisions"),
            rejected=F.sum("rejected"),
        )
    )


def current_revisions(summaries: DataFrame) -> DataFrame:
    """Return the latest valid request for each scenario that has one."""
    return summaries.filter(F.col("revisions") > 0).select(
        "scenario_id",
        *[f"latest.{name}" for name in _SAVED_FIELDS],
        "revisions",
        "rejected",
    )


def saved_scenarios(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and return the current revision of each saved scenario."""
    return current_revisions(
        merge_revisions(to_revision_summaries(requests.distinct()))
    )


def scope_totals(loans: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pre-aggregate the open book for every grade and state scope, including null wildcards.

    Each scenario then equi-joins to only a few pools, regardless of loan and scenario counts.
    """

    def explode_with_wildcard(column: str) -> Column:
        return F.explode(F.array_distinct(F.array(column, F.lit(None))))

    return (
        aggregate_open_pools(loans, benchmark, by=["state"])
        .withColumn("grade", explode_with_wildcard("grade"))
        .withColumn("addr_state", explode_with_wildcard("state"))
        .groupBy(*SCOPE_COLUMNS, "is_default_strict", "benchmark_pd", "benchmark_lgd")
        .agg(
            *alias_columns(loans=F.sum("loans"), exposure=F.sum("exposure_at_default"))
        )
    )


def scope_lookup(loans: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return :func:`scope_totals` as a lookup table for scenario joins, broadcast if small."""
    return broadcast_if_small(scope_totals(loans, benchmark))


def evaluate_scenarios(
    scenarios: DataFrame, scopes: DataFrame, *group_keys: str
) -> DataFrame:
    """Compute stressed and baseline expected loss of valid scenarios using :func:`scope_lookup`."""

    def sum_expected_loss(multiplier: Column, lgd: Column) -> Column:
        pd = stressed_pd("benchmark_pd", multiplier, "is_default_strict")
        return or_zero(F.sum(expected_loss("exposure", pd, lgd)))

    totals = alias_columns(
        loans=or_zero(F.sum("loans")),
        exposure_at_default=or_zero(F.sum("exposure")),
        expected_loss=sum_expected_loss(
            F.col("pd_multiplier"), F.coalesce("lgd", "benchmark_lgd")
        ),
        baseline_expected_loss=sum_expected_loss(F.lit(1.0), F.col("benchmark_lgd")),
    )
    return (
        join_null_safe(scenarios, scopes, SCOPE_COLUMNS, "left")
        .groupBy(*group_keys)
        .agg(*totals)
        .withColumn(
            "loss_multiple", safe_rate("expected_loss", "baseline_expected_loss")
        )
    )


def evaluate_requests(requests: DataFrame, scopes: DataFrame) -> DataFrame:
    """Validate requests and compute expected loss for valid ones. Expects deduplicated input."""
    group_keys = ("request_id", "scenario_id", "verdict")
    is_valid = F.col("verdict") == "priced"
    validated = (
        normalize_scope(requests)
        .withColumn("verdict", F.coalesce(rejection_reason(), F.lit("priced")))
        .withColumns(
            {name: F.when(is_valid, F.col(name)) for name in ("pd_multiplier", "lgd")}
        )
    )
    measure_names = ("loans", "exposure_at_default", "expected_loss")
    return evaluate_scenarios(validated, scopes, *group_keys).select(
        *group_keys,
        *[F.when(is_valid, F.col(name)).alias(name) for name in measure_names],
    )
