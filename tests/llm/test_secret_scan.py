"""Test secret detection in plaintext and nested encodings. All credentials are synthetic."""

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib
from itertools import product
from urllib.parse import quote

import pytest
import zstandard

from loanbook.llm import queries, secret_scan
from loanbook.llm.decoders import Layer
from loanbook.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.llm.corpus import (
    assert_rows,
    documents,
    format_spans,
    make_edge_case_rows,
    read_sample_rows,
    sha256,
)

ACCESS_KEY = "AKIA" + "MADEUPFORTEST234"
PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def make_base64_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04X}" for char in text),
    "base64": make_base64_encoder(bytes),
    "full_width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(33, 127)}
    ),
    "gzip": make_base64_encoder(gzip.compress),
    "zlib": make_base64_encoder(zlib.compress),
    "bzip2": make_base64_encoder(bz2.compress),
    "xz": make_base64_encoder(lambda data: lzma.compress(data, preset=0)),
    "zstd": make_base64_encoder(zstandard.compress),
}


def find_plaintext_secrets(text):
    spans = [
        (kind, *match.span())
        for (kind, pattern), min_length in zip(PATTERNS.items(), (12, 18, 16))
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex or 0]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plaintext_secrets_match_regex_reference(spark):
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        '"',
        " ",
        "=",
        ":",
        "AKIA",
        "Z9Z9Z9Z",
        "beef0123",
        "é😀",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(300)
    ] + make_edge_case_rows()
    result = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id",
        "transform(filter(findings, f -> size(f.encodings) = 0), f -> (f.kind, f.start, f.end))",
    )
    assert_rows(result, [(n, find_plaintext_secrets(text)) for n, text in rows])


def test_sample_report_matches_reference(spark, sample_dir):
    def summarize_spans(spans):
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        return *counts, sha256(format_spans(spans)), format_spans(spans)

    expected = [
        (n, *summarize_spans(find_plaintext_secrets(text)))
        for n, text in read_sample_rows(sample_dir)
    ]
    assert_rows(queries.secret_findings(spark, sample_dir), expected)


def test_triple_encoded_secrets_are_decoded_and_mapped_to_source_offsets(spark):
    rows = []
    for encodings in product(ENCODERS, repeat=3):
        text = f"use {ACCESS_KEY} here"
        for encoding in encodings:
            text = ENCODERS[encoding](text)
        rows.append((len(rows), f"😀 see {text} and more"))
    for doc_id, findings in find_secrets(documents(spark, rows)).collect():
        keys = [finding for finding in findings if finding.kind == "access"]
        assert keys and all(
            6 <= key.start < key.end <= len(rows[doc_id][1]) - 9 for key in keys
        )


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (quote(quote("password=made/up/for/test")), ("url", "url")),
        (f"&#65;K​ＩA{ACCESS_KEY[4:]}\\x35", ("unicode",)),
        (base64.b64encode(f"{ACCESS_KEY}5".encode()).decode(), ("base64",)),
        ("token&quot;&colon; &quot;made&lowbar;up/for/tes\\u{74}", ("unicode",)),
        (quote(f"Ａ\u200bKIA{ACCESS_KEY[4:]}"), ("url", "utf8", "unicode")),
        ("\0".join(ACCESS_KEY), ("utf16",)),
    ],
)
def test_span_covers_exactly_the_encoded_secret(hidden, encodings):
    assert [finding[1:] for finding in scan(f"é%20 x/{hidden} .")] == [
        (7, 7 + len(hidden), encodings)
    ]


def test_detects_secret_in_line_wrapped_base64():
    (finding,) = scan(
        base64.encodebytes(f"{'. ' * 24}{ACCESS_KEY} .".encode()).decode()
    )
    assert (finding.kind, finding.encodings) == ("access", ("folded", "base64"))


@pytest.mark.parametrize("codec", ["utf-16", "utf-16-le", "utf-16-be"])
def test_detects_base64_encoded_utf16_secret(codec):
    (finding,) = scan(base64.b64encode(ACCESS_KEY.encode(codec)).decode())
    assert (finding.kind, finding.encodings) == ("access", ("base64", "utf16"))


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    secrets = [ACCESS_KEY, f"token={ACCESS_KEY}", "\0".join(ACCESS_KEY)]
    secrets += [encode(f"{ACCESS_KEY}5").rstrip("=") for encode in ENCODERS.values()]
    rows = [(n, f"😀 {text} and {text}") for n, text in enumerate(secrets)]
    expected = [(n, "😀 [SECRET] and [SECRET]") for n, _ in rows]
    docs = documents(spark, rows + make_edge_case_rows())
    assert_rows(
        redact_secrets(docs),
        documents(spark, expected + make_edge_case_rows()).collect(),
    )
    assert_rows(redact_secrets(docs, kinds=["hex"]), docs.collect())


def test_decoding_depth_is_unlimited():
    text = f"%{'25' * 300}41{ACCESS_KEY[1:]}"
    assert ("access", 0, len(text), ("url",) * 301) in scan(text)


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer, budget):
        yield Layer(
            layer.text[::-1], "mirror", layer, lambda start, end: (0, len(layer.text))
        )

    monkeypatch.setattr(secret_scan, "unwrap", reverse_layer)
    assert scan(ACCESS_KEY[::-1]) == [("access", 0, 20, ("mirror",))]


def test_reports_decompression_bomb_and_detects_adjacent_secret():
    text = f"{ENCODERS['gzip'](' ' * 5_000_000)} {ENCODERS['gzip'](ACCESS_KEY)}"
    assert [finding.kind for finding in scan(text, work_limit=1000)] == [
        "opaque",
        "access",
    ]


@pytest.mark.parametrize("packing", ["gzip", "zlib", "bzip2", "xz", "zstd"])
def test_oversized_stream_is_fully_scanned(packing):
    # Synthetic log: one secret spans the first chunk boundary, and an encoded one is at the end.
    log = f"{' ' * (2**20 - 9)}{ACCESS_KEY}{' ' * 2**20}{ENCODERS['url']('token=made/up/for/test')}"
    findings = scan(ENCODERS[packing](log), work_limit=1000)
    assert {finding.kind for finding in findings} == {"assign", "access", "opaque"}


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
    assert redact_secrets(documents(spark, [])).isEmpty()
