"""Test PII detection against Python regexes. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from loanbook.llm import queries
from loanbook.llm.pii import find_personal_data, redact_personal_data
from loanbook.llm.pii_candidates import candidates
from loanbook.llm.pii_examples import generate_seed_examples
from loanbook.llm.pii_model import get_seed_model
from tests.llm.corpus import (
    assert_rows,
    documents,
    format_spans,
    make_edge_case_rows,
    read_sample_rows,
    sha256,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@pytest.fixture
def model(spark):
    return get_seed_model(spark)


def test_rule_based_spans_match_regex_reference(spark, model):
    fragments = [" ", *"a@b.c @ _ . 1.2 .255 .0256 00 +1 - ( 4111 😀".split()]
    rng = random.Random(0)
    weights = [[rng.random() ** 3 for _ in fragments] for _ in range(600)]
    texts = [
        "".join(rng.choices(fragments, doc_weights, k=50)) for doc_weights in weights
    ]
    texts += [
        "7 " * 50_000,
        "x" * 200 + "@" + "a." * 50_000,
        "é kim@a.example " * 5_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = find_personal_data(documents(spark, rows), model).selectExpr(
        "doc_id",
        "transform(filter(spans, s -> s.certain), s -> (s.kind, s.start, s.end))",
    )
    expected = [(n, reference_pii_spans(text)) for n, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(PATTERNS)
    assert_rows(result, expected)


def test_sample_report_runs_without_python_udfs_or_shuffles(spark, sample_dir):
    def summarize_spans(spans):
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        return *counts, sha256(format_spans(spans))

    result = queries.personal_data_spans(spark, sample_dir)
    texts = dict(read_sample_rows(sample_dir))
    assert_rows(
        result.drop("spans"),
        [(n, *summarize_spans(reference_pii_spans(texts[n]))) for n in texts],
    )
    for doc_id, serialized_spans in result.select("doc_id", "spans").collect():
        spans = {
            (kind, int(a), int(b))
            for kind, a, b in re.findall(r"(\w+):(\d+):(\d+)", serialized_spans)
        }
        regex_spans = set(reference_pii_spans(texts[doc_id]))
        # Here the model adds only valid cards that the regex misses because of an adjacent number.
        assert regex_spans <= spans
        assert all(
            is_valid("card", texts[doc_id][start:end])
            for _, start, end in spans - regex_spans
        )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange|RDD", plan)


def test_redaction_depends_on_context(spark, model):
    non_pii_texts = [
        "Your order 5551230147 has left.",
        "From 2019-04-01 to 12.05.1999, at 10:30:20, for 12 500 000 people.",
        "The number 9890149938096989 means nothing.",
        "ISBN 978-3-16-148410-0",
        "",
        None,
    ]
    cases = {
        "😀 kim@a.example, +1 (202) 555-0147 or 192.0.2.7.": "😀 [EMAIL], [PHONE] or [IP].",
        "Please call 5551230147 now": "Please call [PHONE] now",
        "Ask at (202) 555-0147.": "Ask at [PHONE].",
        "Visa: 9890149938096989": "Visa: [CARD]",
        "Paid with 4111 1111 1111 1111 12/27": "Paid with [CARD] 12/27",
        "Try robin [at] acme [dot] example today": "Try [EMAIL] today",
        "It is 123-45-6789 and DE89 3704 0044 0532 0130 00.": "It is [SSN] and [IBAN].",
        "Seen at 2001:db8:17::5a1 twice": "Seen at [IP] twice",
        "kim@192.0.2.7 overlaps": "[EMAIL] overlaps",
        f"{'é😀 ' * 700}kim@a.example " * 3: f"{'é😀 ' * 700}[EMAIL] " * 3,
        **{text: text for text in non_pii_texts},
    }
    redacted = redact_personal_data(
        documents(spark, [*enumerate(cases), *make_edge_case_rows()]), model
    )
    assert_rows(
        redacted,
        documents(
            spark, [*enumerate(cases.values()), *make_edge_case_rows()]
        ).collect(),
    )


def test_probabilities_are_accurate_and_calibrated_on_unseen_examples(spark, model):
    unseen = generate_seed_examples(spark, 8000).join(
        generate_seed_examples(spark), "text", "left_anti"
    )
    label_expr = (
        "exists(spans, s -> s.kind = kind AND s.start <= start AND end <= s.end)"
    )
    scored = unseen.select("spans", F.inline(candidates(F.col("text")))).select(
        F.expr(label_expr).alias("right"),
        model.probability(F.col("features")).alias("probability"),
    )
    scored = scored.toPandas()
    assert (
        len(scored) > 1500
        and ((scored["probability"] >= 0.5) == scored["right"]).mean() > 0.95
    )
    for _, bucket in scored.groupby(scored["probability"] >= 0.5):
        assert bucket["probability"].mean() == pytest.approx(
            bucket["right"].mean(), abs=0.03
        )


def test_empty_table(spark, model):
    assert find_personal_data(documents(spark, []), model).isEmpty()
