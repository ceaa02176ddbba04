"""Detect and redact personal data (PII) using only SQL functions and no shuffle.

Generators produce candidate spans, which may overlap, and boosted trees score them by format and
context. A span is selected if its calibrated probability reaches the threshold for its kind. Valid
email and IPv4 addresses, card numbers and international phone numbers are marked as certain and
are always selected.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.pii_candidates import KINDS, candidates
from loanbook.llm.pii_model import PiiModel
from loanbook.llm.span_columns import replace_spans, sort_by, with_max_prior_end
from loanbook.llm.texts import text_or_empty

# With calibrated probabilities, a threshold t weights a false negative as (1 - t) / t false positives.
THRESHOLDS = {
    "email": 0.5,
    "ip": 0.5,
    "card": 0.4,
    "phone": 0.5,
    "ssn": 0.4,
    "iban": 0.4,
}


def find_personal_data(
    docs: DataFrame, model: PiiModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each row's ``text``, ordered by kind, then start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``
    and a ``certain`` flag. An uncertain span contained in another span is dropped.

    Null or empty text has no spans. Rows with a null or duplicate id are scanned like any other,
    texts are scanned in full regardless of length, and other columns are ignored.
    """
    spans = with_max_prior_end(
        sort_by(
            _select_spans(model, thresholds),
            lambda span: [span["start"], -span["end"], ~span["certain"]],
        )
    )
    outermost = F.filter(
        spans, lambda span: span["certain"] | (span["end"] > span["reach"])
    )
    sorted_spans = sort_by(
        F.transform(outermost, lambda span: span.dropFields("reach")),
        lambda span: [
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            span["start"],
        ],
    )
    return docs.select("doc_id", sorted_spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, model: PiiModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Null text and text without PII are left unchanged.
    """

    def build_tag(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", replace_spans(text, _select_spans(model, thresholds), build_tag)
    )


def _select_spans(model: PiiModel, thresholds: Mapping[str, float]) -> Column:
    def score_span(span: Column) -> Column:
        probability = model.probability(span["features"])
        return span.withField("probability", probability).dropFields("features")

    threshold_by_kind = F.map_from_arrays(
        F.lit(list(KINDS)), F.lit([thresholds[kind] for kind in KINDS])
    )
    return F.filter(
        F.transform(candidates(text_or_empty()), score_span),
        lambda span: span["certain"]
        | (span["probability"] >= threshold_by_kind[span["kind"]]),
    )
