"""Monitoring jobs for the servicing feed. Replays are deduplicated and no job waits on a watermark."""

from collections.abc import Sequence
from dataclasses import astuple
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.dates import utc_day
from loanbook.functions.rates import safe_rate
from loanbook.operators.benchmark import grade_risk_benchmark
from loanbook.operators.expected_loss import benchmark_lookup, score_open_loans
from loanbook.operators.fact import classify_loans, is_cash_break
from loanbook.operators.feed import arrival_delay_days
from loanbook.operators.populations import open_loans
from loanbook.operators.scenarios import scenarios_from_table
from loanbook.policy import DEFAULT, DELINQUENT, STANDARD_POLICY, Policy, Scenario
from loanbook.sources.tables import read_table
from loanbook.storage.keyed import KeyedTable
from loanbook.storage.store import Store, Version
from loanbook.streaming.job import VersionedJob, pin_run_setting, pin_policy
from loanbook.streaming.replays import (
    deduplicate_stream,
    is_new_in_batch,
    with_batch_time,
)

LATE_AFTER_DAYS = 7
TOO_LATE_AFTER_DAYS = 30
WINDOW_WEEKS = 4
EPISODE_GAP_DAYS = 45
# Arrears stages in ascending order of severity.
ARREARS_STAGES = (*DELINQUENT, DEFAULT)


class FeedJob(VersionedJob):
    """Base class for jobs that track previously seen updates in the streaming state store."""

    source = "loan_updates"
    output_mode = "update"

    def classify(self, stream: DataFrame) -> DataFrame:
        return classify_loans(
            stream, self.policy, keep=["update_id", "as_of_date", "received_at"]
        )


class FeedControls(FeedJob):
    """Counts deliveries, replays, late rows, blank ids and cash breaks by arrival date."""

    caches_batch = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Count deliveries per day and per distinct update in one aggregation using grouping sets."""
        update_columns = alias_columns(
            update_id="update_id",
            delay=arrival_delay_days(),
            has_blank_id=F.col("loan_id").isNull(),
            has_cash_break=is_cash_break(),
        )
        df = self.classify(stream).select(
            utc_day("received_at").alias("received_day"), *update_columns
        )
        return (
            with_batch_time(df)
            .groupingSets([["received_day"], df.columns], *df.columns)
            .agg(
                *alias_columns(deliveries_so_far=F.count("*"), is_new=is_new_in_batch())
            )
        )

    def write(self, batch: DataFrame, version: Version) -> None:
        is_new_update = F.col("update_id").isNotNull() & F.col("is_new")
        count_conditions = {
            "updates": is_new_update,
            "late_updates": is_new_update & (F.col("delay") > LATE_AFTER_DAYS),
            "blank_ids": is_new_update & F.col("has_blank_id"),
            "cash_breaks": is_new_update & F.col("has_cash_break"),
        }
        batch_metrics = batch.select(
            "received_day",
            *alias_columns(deliveries="deliveries_so_far", max_delay_days="delay"),
            *[
                condition.cast("long").alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        grouped_by_day = self.with_previous("days", batch_metrics).groupBy(
            "received_day"
        )
        version.write(
            "days",
            grouped_by_day.agg(
                *[F.max(name).alias(name) for name in ("deliveries", "max_delay_days")],
                *[or_zero(F.sum(name)).alias(name) for name in count_conditions],
            ),
        )

    def result(self) -> DataFrame:
        daily_metrics = self.store.latest().read("days")
        return daily_metrics.select(
            "received_day",
            "deliveries",
            "updates",
            (F.col("deliveries") - F.col("updates")).alias("replays"),
            "late_updates",
            "blank_ids",
            "cash_breaks",
            "max_delay_days",
            (F.col("blank_ids") + F.col("cash_breaks") == 0).alias("passed"),
        )


class UpdateScoring(FeedJob):
    """Computes expected loss for each update record under every scenario, using fixed benchmarks."""

    caches_batch = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        benchmark: DataFrame,
        scenarios: Sequence[Scenario],
        policy: Policy = STANDARD_POLICY,
    ) -> None:
        super().__init__(spark, folder, policy)
        pin_run_setting(
            spark, folder, "set of scenarios", sorted(map(astuple, scenarios))
        )
        self._lookup = benchmark_lookup(benchmark)
        self._scenarios = scenarios

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        policy: Policy = STANDARD_POLICY,
    ) -> Self:
        """Create the job, saving benchmarks on the first run so restarts do not reread the extract."""

        def compute_benchmark() -> DataFrame:
            loans = classify_loans(read_table(spark, data_dir, "raw_loans"), policy)
            return grade_risk_benchmark(loans, policy)

        pin_policy(spark, folder, policy)
        benchmark = Store(spark, f"{folder}/inputs").write_once(
            "benchmark", compute_benchmark
        )
        scenarios = scenarios_from_table(
            read_table(spark, data_dir, "stress_scenarios")
        )
        return cls(spark, folder, benchmark, scenarios, policy)

    def prepare(self, stream: DataFrame) -> DataFrame:
        fields = ("grade", "is_open_book", "is_default_strict", "outstanding_principal")
        scorable_updates = open_loans(self.classify(stream), graded=True)
        return deduplicate_stream(
            scorable_updates.select("update_id", "loan_id", *fields)
        )

    def write(self, batch: DataFrame, version: Version) -> None:
        score_columns = ("exposure_at_default", "scenario_pd", "expected_loss")
        scores = score_open_loans(batch, self._lookup, self._scenarios)
        version.write(
            "scores",
            scores.select("update_id", "scenario_key", "loan_id", *score_columns),
        )

    def result(self) -> DataFrame:
        return self.store.read("scores")


class ChargeOffWindows(FeedJob):
    """Aggregates reported charge-offs by grade over four-week sliding windows starting each Monday.

    A watermark would drop a report based on the data that arrived before it. Lateness is instead
    determined by each report's own delay, so the result is independent of arrival order.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        fields = ("loan_id", "grade", "is_charged_off", "net_credit_loss")
        reports = self.classify(stream).select(
            "update_id", "as_of_date", "received_at", *fields
        )
        return deduplicate_stream(reports)

    def write(self, batch: DataFrame, version: Version) -> None:
        is_too_late = arrival_delay_days() > TOO_LATE_AFTER_DAYS
        version.write("too_late", batch.filter(is_too_late).hint("rebalance"))

        week_start = F.trunc("as_of_date", "week")
        window_starts = F.array(
            *[F.date_sub(week_start, 7 * weeks) for weeks in range(WINDOW_WEEKS)]
        )
        measures = {
            "updates": F.lit(1),
            "charge_off_reports": or_zero(F.col("is_charged_off").cast("int")),
            "reported_net_loss": F.col("net_credit_loss"),
        }
        batch_metrics = batch.filter(~is_too_late).select(
            F.explode(window_starts).alias("window_start"),
            "grade",
            *alias_columns(measures),
        )
        window_totals = (
            self.with_previous("windows", batch_metrics)
            .groupBy("window_start", "grade")
            .agg(*[F.sum(name).alias(name) for name in measures])
            .withColumn("charge_off_share", safe_rate("charge_off_reports", "updates"))
        )
        version.write("windows", window_totals)

    def result(self) -> DataFrame:
        return self.store.latest().read("windows")

    def too_late(self) -> DataFrame:
        """Return the deduplicated reports that were excluded for arriving too late."""
        return self.store.read("too_late")


class ArrearsEpisodes(FeedJob):
    """Sessionizes each loan's arrears reports into episodes, merging in late-arriving reports."""

    @cached_property
    def episodes(self) -> KeyedTable:
        return KeyedTable(self.store, "episodes", key="loan_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        stage = F.array_position(
            F.lit(list(ARREARS_STAGES)), F.col("loan_status")
        ).cast("int")
        reports = self.classify(stream).select(
            "update_id",
            "loan_id",
            "as_of_date",
            "outstanding_principal",
            stage.alias("stage"),
        )
        return deduplicate_stream(
            reports.filter(F.col("loan_id").isNotNull() & (F.col("stage") > 0))
        )

    def write(self, batch: DataFrame, version: Version) -> None:
        date_bounds = alias_columns(first_date="as_of_date", last_date="as_of_date")
        episodes = batch.groupBy("loan_id", *date_bounds).agg(
            F.count("*").alias("updates"),
            F.max("stage").alias("worst_stage"),
            F.max("outstanding_principal").alias("peak_balance"),
        )
        if not self.store.is_empty():
            episodes = episodes.unionByName(self.episodes.rows_of(batch))
        self.episodes.upsert(version, merge_episodes(episodes))

    def result(self) -> DataFrame:
        worst_status = F.element_at(F.lit(list(ARREARS_STAGES)), F.col("worst_stage"))
        return self.episodes.read().select(
            "loan_id",
            "first_date",
            "last_date",
            "updates",
            worst_status.alias("worst_status"),
            "peak_balance",
        )


def merge_episodes(episodes: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Merge each loan's episodes that overlap or are at most ``gap_days`` apart."""
    loan_window = Window.partitionBy("loan_id").orderBy("first_date", "last_date")
    max_previous_end = F.max("last_date").over(
        loan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "follows_gap", F.datediff("first_date", max_previous_end) > gap_days
        )
        .withColumn("episode", F.count_if("follows_gap").over(loan_window))
        .groupBy("loan_id", "episode")
        .agg(
            *alias_columns(
                first_date=F.min("first_date"),
                last_date=F.max("last_date"),
                updates=F.sum("updates"),
                worst_stage=F.max("worst_stage"),
                peak_balance=F.max("peak_balance"),
            )
        )
        .drop("episode")
    )
