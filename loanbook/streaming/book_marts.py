"""Data marts over the current loan book, updated incrementally after each micro-batch."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import share_of
from loanbook.functions.columns import ColumnOrName, as_column, alias_columns
from loanbook.functions.exact import from_exact, sum_exact, to_exact
from loanbook.functions.rates import safe_rate
from loanbook.operators.populations import open_loans, resolved_loans
from loanbook.operators.segments import (
    SEGMENT_KEYS,
    segment_column,
    unpivot_segments,
    drop_null_segments,
)
from loanbook.operators.versions import (
    deduplicate_extract,
    typed_versions,
    update_versions,
)
from loanbook.storage.store import Version
from loanbook.streaming.book import BookJob

LOSS_SEGMENTS = ("grade", "term", "purpose", "state")


def _apply_sign(value: ColumnOrName) -> Column:
    return F.col("sign") * as_column(value)


class BookMart(BookJob):
    """Maintains totals by adding each new loan version and retracting the one it replaces.

    Amounts use exact arithmetic, so retracting a loan from a group leaves no rounding error.
    """

    fields: ClassVar[tuple[str, ...]]
    keys: ClassVar[tuple[str, ...]]
    counts: ClassVar[tuple[str, ...]] = ("loans",)
    amounts: ClassVar[tuple[str, ...]]

    @abstractmethod
    def contributions(self, loans: DataFrame) -> DataFrame:
        """Return the grouping keys, counts and exact amounts for loans with a ``sign`` of 1 or -1."""

    def write_extract(self, extract: DataFrame, version: Version) -> None:
        records = typed_versions(
            deduplicate_extract(extract, self.policy), self.fields, self.policy
        )
        loans = self.loans.replace(version, records)
        self._write_totals(version, loans.withColumn("sign", F.lit(1)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return typed_versions(update_versions(stream), self.fields, self.policy)

    def write(self, batch: DataFrame, version: Version) -> None:
        changes = self.loans.upsert(version, self.superseding(batch, *self.fields))
        additions = changes.select(*self.fields, F.lit(1).alias("sign"))
        retractions = changes.select("replaced.*").select(
            *self.fields, F.lit(-1).alias("sign")
        )
        self._write_totals(version, additions.unionByName(retractions))

    def _write_totals(self, version: Version, signed_loans: DataFrame) -> None:
        combined_df = self.with_previous("totals", self.contributions(signed_loans))
        version.write(
            "totals", self.add_up(combined_df, *self.keys).filter(F.col("loans") > 0)
        )

    def add_up(self, df: DataFrame, *group_columns: str) -> DataFrame:
        """Sum the counts and exact amounts by ``group_columns``."""
        return df.groupBy(*group_columns).agg(
            *[F.sum(name).alias(name) for name in self.counts],
            *[sum_exact(name).alias(name) for name in self.amounts],
        )

    def totals(self) -> DataFrame:
        stored_df = self.store.latest().read("totals")
        return stored_df.withColumns({name: from_exact(name) for name in self.amounts})


class SegmentLosses(BookMart):
    """Aggregates defaults and losses of resolved loans by grade, term, purpose and state."""

    fields = (
        *map(segment_column, LOSS_SEGMENTS),
        "issue_date",
        "is_model_eligible",
        "is_default_strict",
        "funded_amount",
        "net_credit_loss",
    )
    keys = SEGMENT_KEYS
    counts = ("loans", "defaults")
    amounts = ("funded_exposure", "net_credit_loss")

    def contributions(self, loans: DataFrame) -> DataFrame:
        measures = {
            "loans": F.col("sign"),
            "defaults": _apply_sign(F.col("is_default_strict").cast("int")),
            "funded_exposure": to_exact(_apply_sign("funded_amount")),
            "net_credit_loss": to_exact(_apply_sign("net_credit_loss")),
        }
        # Exact sums are expensive, so pre-aggregate before unpivoting to sum each loan only once.
        measures_df = resolved_loans(loans).withColumns(measures)
        aggregated_df = self.add_up(measures_df, *map(segment_column, LOSS_SEGMENTS))
        unpivoted_df = unpivot_segments(aggregated_df, LOSS_SEGMENTS)
        return drop_null_segments(unpivoted_df).select(*self.keys, *measures)

    def result(self) -> DataFrame:
        return self.totals().withColumns(
            {
                "default_rate": safe_rate("defaults", "loans"),
                "net_credit_loss_rate": safe_rate("net_credit_loss", "funded_exposure"),
            }
        )


class OpenBookMonitor(BookMart):
    """Aggregates open exposure by state and status."""

    fields = ("state", "loan_status", "is_open_book", "outstanding_principal")
    keys = ("state", "loan_status")
    amounts = ("outstanding_exposure",)

    def contributions(self, loans: DataFrame) -> DataFrame:
        exposure = to_exact(_apply_sign("outstanding_principal"))
        measures = alias_columns(loans="sign", outstanding_exposure=exposure)
        return open_loans(loans).select(*self.keys, *measures)

    def result(self) -> DataFrame:
        share = share_of("outstanding_exposure", "state")
        return self.totals().withColumn("state_exposure_share", share)
