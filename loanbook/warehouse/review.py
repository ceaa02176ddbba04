"""Generate the executive credit review, a Markdown report whose metrics all trace to a mart."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.operators.joins import union_by_name
from loanbook.operators.maturity import exposure_rate_shift, funnel_from_marts
from loanbook.operators.open_book import delinquency_spread
from loanbook.operators.segment_risk import (
    MIN_SEGMENT_LOANS,
    segment_risk_spread,
    tail_concentration,
    top_default_contributor,
)
from loanbook.operators.statements import (
    change_direction,
    template_values,
    render_template,
)
from loanbook.storage import files
from loanbook.storage.scratch import materialize
from loanbook.warehouse.build import FACT, Build

REVIEW_METRICS_SCHEMA = (
    "source_query string, item string, metric string, value double, finding string"
)

# Display labels for segment types with technical names.
_DIMENSIONS = {"interest_rate_band": "interest rate", "dti_band": "debt to income"}


class Finding(NamedTuple):
    """A template rendered per result row; ``item`` and ``rank`` are the label and sort columns."""

    source: str
    template: str
    item: str | None = None
    rank: str | None = None
    if_empty: str | None = None


class Section(NamedTuple):
    title: str
    introduction: str
    findings: tuple[Finding, ...]


SECTIONS = (
    Section(
        "Summary",
        "A loan is resolved once its outcome is known, and matured if its term had also run out "
        "by the maturity cutoff, {cutoff}.",
        (
            Finding(
                "population_funnel",
                "Of {raw_rows:count} records, {resolved_loans:count} are resolved "
                "({resolved_share:percent}) and {matured_loans:count} matured "
                "({matured_share:percent}). The cutoff keeps {retention_rate:percent} of the "
                "resolved loans.",
            ),
            Finding(
                "executive_summary",
                "Matured loans, with {matured_exposure:money} lent and {matured_defaults:count} "
                "defaults, default at {matured_default_rate:percent}. Counting every resolved "
                "loan gives {resolved_default_rate:percent}, so waiting for maturity moves the "
                "rate by {default_rate_change_pp:decimal} pp "
                "({default_rate_relative_change:percent}).",
            ),
            Finding(
                "exposure_rate_shift",
                "Weighted by amount lent, the rate goes from {baseline_rate:percent} to "
                "{comparison_rate:percent}: {change_percentage_points:decimal} pp "
                "({relative_change:percent}).",
            ),
        ),
    ),
    Section(
        "Credit economics",
        "Lifetime totals of matured loans, not annualised and before funding and running costs.",
        (
            Finding(
                "credit_economics_summary",
                "Interest of {interest_received:money} stands against a net credit loss of "
                "{net_credit_loss:money}, which is {net_credit_loss_rate:percent} of the amount "
                "lent and {loss_to_interest_ratio:percent} of that interest. The pricing cushion "
                "is {pricing_cushion_proxy:percent} and the net cash return "
                "{net_cash_return_proxy:percent}. Of the principal charged off, "
                "{observed_recovery_rate:percent} came back and {observed_lgd_proxy:percent} "
                "was lost.",
            ),
        ),
    ),
    Section(
        "Open book",
        "Principal still owed in the observation month, {observed}.",
        (
            Finding(
                "open_book_summary",
                "{loans:count} open loans owe {outstanding_exposure:money}: "
                "{current_loans:count} current ({current_exposure:money}), "
                "{delinquent_loans:count} delinquent ({delinquent_exposure:money}, or "
                "{delinquent_exposure_rate:percent} of the balance) and {default_loans:count} in "
                "default ({default_exposure:money}). Weighted by balance, they pay "
                "{weighted_average_interest_rate:decimal}% and have been on the book for "
                "{exposure_weighted_months_on_book:tenths} months.",
            ),
            Finding(
                "delinquency_spread",
                "Grade {high_grade} ({high_loans:count} loans) has {high_rate:percent} of its "
                "balance delinquent, {spread_multiple:decimal} times the {low_rate:percent} of "
                "grade {low_grade} ({low_loans:count} loans).",
                if_empty="No two grades with delinquent loans meet the minimum segment size.",
            ),
        ),
    ),
    Section(
        "Segmentation",
        "Matured loans; these are associations, not causes. The minimum segment size for a "
        "comparison is {min_loans:,} loans.",
        (
            Finding(
                "segment_risk_spread",
                "By {dimension}, the default rate runs from {low_rate:percent} for "
                "{low_segment} ({low_loans:count} loans) to {high_rate:percent} for "
                "{high_segment} ({high_loans:count} loans): {gap_pp:decimal} pp apart, a "
                "multiple of {risk_multiple:decimal}.",
                item="segment_type",
                if_empty="No segment comparison meets the minimum segment size.",
            ),
            Finding(
                "tail_concentration",
                "Grades E to G hold {tail_loans:count} of {portfolio_loans:count} loans, "
                "{tail_exposure:money} of {portfolio_exposure:money} lent "
                "({exposure_share:percent}) and {tail_defaults:count} of "
                "{portfolio_defaults:count} defaults ({default_share:percent}).",
            ),
            Finding(
                "top_default_contributor",
                "No purpose brings more defaults than {purpose}: {default_contribution:percent} "
                "of them, on {exposure_share:percent} of the amount lent.",
                item="purpose",
            ),
        ),
    ),
    Section(
        "Expected-loss scenarios",
        "These results are assumptions, not observed outcomes: they apply each grade's "
        "historical lifetime PD and LGD to open balances, and are neither a forecast nor an "
        "accounting provision.",
        (
            Finding(
                "expected_loss_summary",
                "{scenario_name} (PD times {pd_multiplier:decimal}): {loans:count} loans owing "
                "{exposure_at_default:money} would lose {expected_loss:money}, or "
                "{expected_loss_rate:percent}, at a PD of {exposure_weighted_pd:percent} and an "
                "LGD of {exposure_weighted_lgd:percent}. Change from the baseline: {direction}, "
                "{expected_loss_change:money} ({expected_loss_relative_change:percent}, "
                "{expected_loss_rate_change_pp:decimal} pp).",
                item="scenario_key",
                rank="pd_multiplier",
                if_empty="There is no open, graded loan to score.",
            ),
        ),
    ),
    Section(
        "Suggested actions",
        "These follow from the figures above. They are prompts for the credit committee, and not "
        "proof that a change would pay.{actions}",
        (),
    ),
    Section(
        "Limits",
        "The data holds only loans that were granted, so it says nothing about refused "
        "applicants. Matured loans tend to be older and shorter than open ones, which may behave "
        "differently. Balances are those of today, not of the day a loan would default.",
        (),
    ),
)


def executive_findings(build: Build, min_loans: int = MIN_SEGMENT_LOANS) -> DataFrame:
    """Return the rendered findings, each with its metric values in ``figures``."""
    summary = build.mart("executive_summary")
    segments = build.mart("segment_performance")
    losses = build.mart("expected_loss_summary")
    spreads = segment_risk_spread(segments, min_loans).selectExpr(
        "*", "segment_type AS dimension"
    )
    results = {
        "population_funnel": funnel_from_marts(
            build.mart("data_quality_summary"), summary
        ),
        "executive_summary": summary,
        "exposure_rate_shift": exposure_rate_shift(summary),
        "credit_economics_summary": build.mart("credit_economics_summary"),
        "open_book_summary": build.mart("open_book_summary"),
        "delinquency_spread": delinquency_spread(
            build.mart("open_book_segments"), min_loans
        ),
        "segment_risk_spread": spreads.replace(_DIMENSIONS, subset="dimension"),
        "tail_concentration": tail_concentration(build.table(FACT)),
        "top_default_contributor": top_default_contributor(segments),
        "expected_loss_summary": losses.withColumn("direction", change_direction()),
    }
    return union_by_name(
        results[finding.source].select(
            *alias_columns(
                source_query=F.lit(finding.source),
                item=finding.item or F.lit(""),
                rank=finding.rank or F.lit(0.0),
                finding=render_template(finding.template),
                figures=template_values(finding.template),
            )
        )
        for section in SECTIONS
        for finding in section.findings
    )


def write_review(
    build: Build, path: str, min_loans: int = MIN_SEGMENT_LOANS
) -> DataFrame:
    """Write the review, unless a check has failed, and return one row per reported metric."""
    build.require_no_failed_check("executive review")
    findings = materialize(executive_findings(build, min_loans))
    text = _render_markdown(build, findings, min_loans)
    files.publish_file(
        build.spark,
        path,
        lambda folder: files.write_text_file(build.spark, f"{folder}/part-0", text),
    )
    metrics = F.explode("figures").alias("metric", "value")
    return findings.select("source_query", "item", metrics, "finding")


def _recommend_actions(finding_rows: Sequence[Row]) -> Iterator[str]:
    """Yield a recommendation for each actionable finding, followed by a general one."""

    def get_top_item(
        source: str, metric: str, threshold: float
    ) -> list[tuple[str, float]]:
        rows = [row for row in finding_rows if row.source_query == source]
        values = [(row.item, row.figures[metric] or 0) for row in sorted(rows)]
        return sorted(
            (pair for pair in values if pair[1] > threshold), key=lambda pair: -pair[1]
        )[:1]

    for dimension, gap in get_top_item("segment_risk_spread", "gap_pp", 0):
        yield (
            f"Revisit limits and prices by {_DIMENSIONS.get(dimension, dimension)} first: at "
            f"{gap:.2f} pp, no dimension separates default rates further."
        )
    for purpose, share in get_top_item(
        "top_default_contributor", "default_contribution", 0
    ):
        yield f"Audit a sample of {purpose} loans, which bring {share:.2%} of all defaults."
    for _, rate in get_top_item("open_book_summary", "delinquent_exposure_rate", 0):
        yield f"Work the delinquency watchlist by balance; {rate:.2%} of open exposure is late."
    for scenario, increase in get_top_item(
        "expected_loss_summary", "expected_loss_relative_change", 0
    ):
        yield f"Check that reserves could bear {increase:.2%} more loss, as in scenario {scenario}."
    yield "Judge underwriting by matured loans, and follow young vintages by their loss curves."


def _render_markdown(build: Build, findings: DataFrame, min_loans: int) -> str:
    """Render the findings as Markdown, collecting at most 13 rows plus one per scenario."""
    finding_rows = findings.select(
        "source_query", "rank", "item", "finding", "figures"
    ).collect()
    context = {
        "cutoff": build.policy.snapshot_date,
        "observed": build.policy.source_observation_date,
        "min_loans": min_loans,
        "actions": "".join(
            f"\n- {action}" for action in _recommend_actions(finding_rows)
        ),
    }
    blocks = ["# Executive credit review"]
    for section in SECTIONS:
        statements = []
        for finding in section.findings:
            rows = sorted(
                row for row in finding_rows if row.source_query == finding.source
            )
            statements += [row.finding for row in rows] or [finding.if_empty]
        bullets = "\n".join(f"- {statement}" for statement in statements if statement)
        blocks += [
            f"## {section.title}",
            section.introduction.format(**context),
            bullets,
        ]
    return "\n\n".join(filter(None, blocks)) + "\n"
