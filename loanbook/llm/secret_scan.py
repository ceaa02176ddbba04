"""Detect credentials in text, including under nested layers of encoding.

Layers are scanned breadth-first, starting from the original text. Any decodable content in a layer
is queued as a new layer, until no new layers appear. Findings are mapped back through the layers
to character offsets in the original text. No shuffle is needed.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.decoders import DECODABLE_PATTERNS, Layer, unwrap
from loanbook.llm.span_columns import replace_spans
from loanbook.llm.texts import text_udf, utf8

# Maps each kind to its regex and the minimum length of the captured value.
DETECTORS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Content that expands beyond the work limit is scanned in chunks and also reported as a finding.
OPAQUE_KIND = "opaque"
KINDS = (*DETECTORS, OPAQUE_KIND)
WORK_LIMIT = 1 << 24

_COMPILED_DETECTORS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in DETECTORS.items()
}
_PREFILTER_PATTERNS = [
    *(pattern for pattern, _ in DETECTORS.values()),
    *DECODABLE_PATTERNS,
]
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    dict(
        kind=pa.string(),
        start=pa.int64(),
        end=pa.int64(),
        encodings=pa.list_(pa.string()),
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def find_secrets(docs: DataFrame, work_limit: int = WORK_LIMIT) -> DataFrame:
    """Scan each row's ``text`` and return ``doc_id`` and ``findings``, ignoring other columns.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the
    ``encodings`` applied to it, outermost first. Findings are ordered by start, then kind.

    A null or empty text has no findings. Rows with a null or duplicate id are scanned like any
    other, and long texts are never truncated. The decoding budget for a text is ``work_limit``
    characters plus 64 times its length. A layer over budget, such as a zip bomb, is scanned in full
    in overlapping chunks. It is also reported as opaque, because a long encoded run that spans two
    chunks, or one inside a nested bomb, may not be decoded.
    """
    return docs.select("doc_id", _findings_column(work_limit).alias("findings"))


def redact_secrets(
    docs: DataFrame, kinds: Sequence[str] = KINDS, work_limit: int = WORK_LIMIT
) -> DataFrame:
    """Replace findings of the given ``kinds`` in ``text`` with ``[SECRET]``.

    For an encoded secret, the characters that encode it are replaced. Overlapping findings are
    merged. All rows and columns are preserved; null texts and texts without findings are unchanged.
    """
    selected = F.filter(
        _findings_column(work_limit), lambda finding: finding["kind"].isin(*kinds)
    )
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", replace_spans(text, selected, lambda _: F.lit("[SECRET]"))
    )


def _findings_column(work_limit: int) -> Column:
    return text_udf(partial(_scan_slice, work_limit), _FINDINGS_SCHEMA)(utf8())


def scan(text: str, work_limit: int = WORK_LIMIT) -> list[Finding]:
    """Return all findings in a text, deduplicated across layers by keeping the outermost."""
    encodings_by_span, oversized = {}, []

    def record_findings(layers: Iterable[Layer]) -> None:
        for layer in layers:
            for kind, start, end in _detect(layer.text):
                encodings_by_span.setdefault(
                    (kind, *layer.in_original(start, end)), layer.encodings
                )

    def mark_opaque_and_split(layer: Layer) -> Iterator[Layer]:
        encodings_by_span.setdefault(
            (OPAQUE_KIND, *layer.in_original(0, len(layer.text))), layer.encodings
        )
        return layer.chunks()

    record_findings(_iter_layers(Layer(text), work_limit, oversized))
    for layer in oversized:
        for chunk in mark_opaque_and_split(layer):
            nested_oversized = []
            record_findings(_iter_layers(chunk, work_limit, nested_oversized))
            # Nested zip bombs can recurse forever, so scan these without decoding them further.
            for nested_layer in nested_oversized:
                record_findings(mark_opaque_and_split(nested_layer))
    findings = (
        Finding(*span, encodings) for span, encodings in encodings_by_span.items()
    )
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def _iter_layers(
    root: Layer, work_limit: int, oversized: list[Layer]
) -> Iterator[Layer]:
    """Yield layers breadth-first from ``root``, diverting those over budget to ``oversized``."""
    budget = work_limit + 64 * len(root.text)
    queue, seen = deque([root]), set()
    while queue:
        layer = queue.popleft()
        yield layer
        for child in unwrap(layer, lambda: budget):
            source_span = child.in_original(0, len(child.text))
            # Identical content from the same span means a cycle, or the same decodings reordered.
            key = source_span, xxhash.xxh3_128_digest(
                child.text.encode(errors="surrogatepass")
            )
            if key in seen:
                continue
            seen.add(key)
            if len(child.text) > budget:
                oversized.append(child)
            else:
                queue.append(child)
            budget -= min(len(child.text), budget // 2)


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (_, min_length) in DETECTORS.items():
        for match in _COMPILED_DETECTORS[kind].finditer(text):
            if len(match[1]) >= min_length:
                yield kind, *match.span()


def _scan_slice(work_limit: int, texts: pa.Array) -> pa.ListArray:
    """Scan texts after prefiltering with Arrow's linear-time regex, as most have no matches."""
    strings = texts.cast(pa.large_binary()).view(pa.large_string())
    matches = [
        pc.match_substring_regex(strings, pattern) for pattern in _PREFILTER_PATTERNS
    ]
    findings = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.any(matches, axis=0)):
        findings[row] = scan(texts[row].as_py().decode(errors="replace"), work_limit)
    return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))
