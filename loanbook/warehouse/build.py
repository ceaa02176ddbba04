"""The warehouse build: one fact table, two dimensions and eleven marts, replaced atomically."""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import MissingOutput, PublicationBlocked
from loanbook.functions.bands import BANDS
from loanbook.functions.columns import alias_columns
from loanbook.operators.benchmark import grade_risk_benchmark
from loanbook.operators.controls import (
    TOLERANCES,
    check_marts,
    control_totals,
    reconciliation_checks,
)
from loanbook.operators.economics import credit_economics_summary, segment_economics
from loanbook.operators.expected_loss import (
    expected_loss_scenarios,
    expected_loss_summary,
    score_pools,
)
from loanbook.operators.fact import fact_loan
from loanbook.operators.joins import union_by_name
from loanbook.operators.maturity import executive_summary
from loanbook.operators.open_book import open_book_segments, open_book_summary
from loanbook.operators.quality import data_quality_summary
from loanbook.operators.scenarios import scenario_dimension
from loanbook.operators.segment_risk import segment_performance
from loanbook.operators.vintages import vintage_performance
from loanbook.policy import (
    STANDARD_POLICY,
    STANDARD_SCENARIOS,
    Policy,
    Scenario,
    validate_scenarios,
)
from loanbook.storage.concurrent import run_concurrently
from loanbook.storage.scratch import materialize
from loanbook.storage.store import Store, Version
from loanbook.warehouse.marts import MARTS

FACT = "fact_loan"
SCENARIO_DIMENSION = "dim_scenario"
BENCHMARK_DIMENSION = "dim_grade_risk_benchmark"
TABLES = (
    FACT,
    SCENARIO_DIMENSION,
    BENCHMARK_DIMENSION,
    *(mart.table for mart in MARTS.values()),
)

# Marts that depend only on the fact table.
_FACT_MARTS = {
    "data_quality_summary": data_quality_summary,
    "executive_summary": executive_summary,
    "vintage_performance": vintage_performance,
    "segment_performance": segment_performance,
    "credit_economics_summary": credit_economics_summary,
    "segment_economics": segment_economics,
    "open_book_summary": open_book_summary,
    "open_book_segments": open_book_segments,
}

# Marts read by the reconciliation checks, and the fact columns those marts and checks require.
_CHECKED_MARTS = (
    "credit_economics_summary",
    "open_book_summary",
    "expected_loss_summary",
)
_CHECKED_COLUMNS = """
    loan_id funded_amount outstanding_principal interest_rate grade issue_year
    is_contractually_mature months_on_book loan_status total_payment principal_received
    interest_received late_fees_received recoveries collection_recovery_fee net_recovery
    principal_recovery_applied gross_principal_shortfall net_credit_loss net_cash_return
    is_default_strict is_delinquent is_open_book is_model_eligible
""".split()
_HEADLINE_MARTS = ("executive_summary", "vintage_performance", "segment_performance")
_HEADLINE_COLUMNS = (
    "issue_date",
    "sub_grade",
    "purpose",
    "term_months",
    "state",
    *BANDS,
)


class Build:
    """The stored tables of one build, and the quality gates for publishing them."""

    def __init__(self, version: Version) -> None:
        self.spark = version.store.spark
        self.version = version

    @classmethod
    def latest(cls, spark: SparkSession, warehouse: str) -> "Build":
        """Return the latest complete build in a warehouse folder, or raise if there is none."""
        return cls(Store(spark, warehouse).latest())

    def previous(self) -> "Build":
        """Return the previous build, or raise ``MissingOutput`` if this is the first."""
        store = self.version.store
        prior_versions = [
            version
            for version in store.versions()
            if version.number < self.version.number
        ]
        if not prior_versions:
            raise MissingOutput(f"{store.root} holds no earlier build")
        return Build(prior_versions[-1])

    def table(self, name: str) -> DataFrame:
        return self.version.read(name)

    def mart(self, name: str) -> DataFrame:
        return self.table(MARTS[name].table)

    def create_views(self) -> None:
        """Register all fourteen tables as temporary views for ``spark.sql``."""
        for name in TABLES:
            self.table(name).createOrReplaceTempView(name)

    @cached_property
    def policy(self) -> Policy:
        """The policy used to build the tables."""
        return self.version.read_policy()

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for all fourteen tables."""
        return union_by_name(
            self.table(name).agg(
                *alias_columns(table_name=F.lit(name), row_count=F.count("*"))
            )
            for name in TABLES
        )

    def reconcile(self) -> DataFrame:
        """Reconcile the currently stored marts against totals recomputed from the fact table."""
        return reconciliation_checks(self.table(FACT), *map(self.mart, _CHECKED_MARTS))

    @cached_property
    def verdicts(self) -> dict[str, bool | None]:
        """Whether each check passed; ``None`` if it was inconclusive (nothing to compare)."""
        checks = self.mart("reconciliation_checks").select("check_name", "passed")
        results = dict(checks.take(len(TOLERANCES)))
        return {name: results.get(name) for name in TOLERANCES}

    def require_no_failed_check(self, output: str) -> None:
        """Block extracts and the review if any check failed. Inconclusive checks are allowed."""
        if failed := [
            name for name, passed in self.verdicts.items() if passed is False
        ]:
            raise PublicationBlocked(output, failed)

    def require_all_checks_passed(self, output: str) -> None:
        """Block the hosted bundle if any check failed or was inconclusive."""
        if blocking_checks := [
            name for name, passed in self.verdicts.items() if not passed
        ]:
            raise PublicationBlocked(output, blocking_checks)


def write_fact_table(
    records: DataFrame, folder: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Write only the fact table, replacing any previous one, and return the stored table."""
    fact = fact_loan(records, policy)
    with Store(records.sparkSession, folder).new_version() as version:
        return version.write(FACT, fact)


def build_warehouse(
    records: DataFrame,
    warehouse: str,
    policy: Policy = STANDARD_POLICY,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> Build:
    """Build all fourteen tables from raw string records, even if reconciliation checks fail.

    Records are parsed once, into the stored fact table, and each mart reads only the columns it
    needs from it. The new tables atomically replace the previous ones once all are written.
    """
    validate_scenarios(scenarios)
    return _build(fact_loan(records, policy), warehouse, policy, scenarios, _FACT_MARTS)


def run_trial_build(
    records: DataFrame,
    folder: str,
    policy: Policy = STANDARD_POLICY,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Return a build's reconciliation checks, writing only the tables and columns they need.

    ``folder`` is a scratch location and must not be a warehouse. Without a baseline scenario, the
    expected loss checks are inconclusive.
    """
    loans = fact_loan(records, policy).select(_CHECKED_COLUMNS)
    marts = [name for name in _CHECKED_MARTS if name in _FACT_MARTS]
    return _build(loans, folder, policy, scenarios, marts).mart("reconciliation_checks")


def run_headline_build(
    records: DataFrame,
    folder: str,
    policy: Policy = STANDARD_POLICY,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> Build:
    """Build the :func:`run_trial_build` tables plus three marts for the dashboard's front page."""
    validate_scenarios(scenarios)
    loans = fact_loan(records, policy).select(*_CHECKED_COLUMNS, *_HEADLINE_COLUMNS)
    marts = [
        name for name in (*_CHECKED_MARTS, *_HEADLINE_MARTS) if name in _FACT_MARTS
    ]
    return _build(loans, folder, policy, scenarios, marts)


def _build(
    loans: DataFrame,
    folder: str,
    policy: Policy,
    scenarios: Sequence[Scenario],
    fact_marts: Iterable[str],
) -> Build:
    spark = loans.sparkSession
    with Store(spark, folder).new_version() as version:
        fact = version.write(FACT, loans)
        totals, *_ = run_concurrently(
            spark,
            [
                lambda: materialize(control_totals(fact)),
                partial(_write_loss_tables, version, fact, policy, scenarios),
                partial(
                    version.write,
                    SCENARIO_DIMENSION,
                    scenario_dimension(spark, scenarios),
                ),
                *[
                    _mart_writer(version, name, _FACT_MARTS[name], fact)
                    for name in fact_marts
                ],
            ],
        )
        build = Build(version)
        checks = check_marts(totals, *map(build.mart, _CHECKED_MARTS))
        version.write(MARTS["reconciliation_checks"].table, checks)
        version.write_policy(policy)
    return build


def _mart_writer(
    version: Version,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    source: DataFrame,
) -> Callable[[], DataFrame]:
    return lambda: version.write(MARTS[name].table, transform(source))


def _write_loss_tables(
    version: Version, fact: DataFrame, policy: Policy, scenarios: Sequence[Scenario]
) -> None:
    benchmark = version.write(BENCHMARK_DIMENSION, grade_risk_benchmark(fact, policy))
    pools = materialize(score_pools(fact, benchmark, scenarios))
    run_concurrently(
        fact.sparkSession,
        [
            _mart_writer(
                version, "expected_loss_scenarios", expected_loss_scenarios, pools
            ),
            _mart_writer(
                version, "expected_loss_summary", expected_loss_summary, pools
            ),
        ],
    )
