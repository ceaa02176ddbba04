"""Decode one level of nested encodings, mapping decoded spans back to the parent text.

Decoded bytes are stored as Latin-1 text so that every decoder can be applied to every layer.
"""

import base64
import bz2
import html
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import zstandard

Span = tuple[int, int]

_PERCENT_ESCAPE_PATTERN = r"%([0-9A-Fa-f]{2})"
# Zero-width characters and the soft hyphen, followed by the full-width forms of printable ASCII.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_FULL_WIDTH = "\uff01-\uff5e"
_FULL_WIDTH_SHIFT = 0xFEE0
_UNICODE_PATTERN = "|".join(
    [
        r"&#([0-9]{1,6});",
        r"&#[xX]([0-9A-Fa-f]{1,5});",
        r"&(?:amp|apos|colon|equals|lowbar|percnt|period|plus|quot|sol);",
        r"[\\%]u([0-9A-Fa-f]{4})",
        r"\\u\{([0-9A-Fa-f]{1,5})\}",
        r"\\U000([0-9A-Fa-f]{5})",
        r"\\x([0-9A-Fa-f]{2})",
        r"""\\["'/]""",
        f"[{_INVISIBLE_CHARS}{_FULL_WIDTH}]",
    ]
)
# The same invisible and full-width characters in UTF-8, as they appear in decoded bytes.
_UTF8_PATTERN = "|".join(
    [
        *(char.encode().decode("latin-1") for char in _INVISIBLE_CHARS),
        r"\xef[\xbc\xbd][\x80-\xbf]",
    ]
)
# ASCII encoded as UTF-16 has a null byte between characters in either byte order.
_UTF16_PATTERN = r"(?:[\t-~]\x00){15,}[\t-~]"
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# 22 Base64 characters encode 16 bytes, the minimum secret length.
_BASE64_PATTERN = _BASE64_CHAR + "{22,}"
_LINE_WRAP_PATTERN = rf"\n(?<={_BASE64_CHAR}{{60}}\n)(?={_BASE64_CHAR})|\r\n(?<={_BASE64_CHAR}{{60}}\r\n)(?={_BASE64_CHAR})"


def _read_zstd(data: memoryview, size: int) -> Iterator[bytes]:
    return iter(
        partial(zstandard.ZstdDecompressor().stream_reader(data).read, size), b""
    )


def _read(new_decompressor: Callable, data: memoryview, size: int) -> Iterator[bytes]:
    decompressor = new_decompressor()
    while not decompressor.eof and (chunk := decompressor.decompress(data, size)):
        yield chunk
        # Only zlib returns unconsumed input; the others buffer it internally.
        data = getattr(decompressor, "unconsumed_tail", b"")


# Maps each compression format to its magic bytes pattern and chunked reader.
_COMPRESSION_FORMATS = {
    "gzip": (r"\x1f\x8b\x08", partial(_read, partial(zlib.decompressobj, 31))),
    "zlib": (r"x[\x01^\x9c\xda]", partial(_read, zlib.decompressobj)),
    "bzip2": (r"BZh[1-9]1AY", partial(_read, bz2.BZ2Decompressor)),
    "xz": (r"\xfd7zXZ\x00", partial(_read, lzma.LZMADecompressor)),
    "zstd": (r"\x28\xb5\x2f\xfd", _read_zstd),
}
_CHUNK_BYTES = 1 << 20
_OVERLAP_BYTES = 1 << 18
_DECOMPRESSION_ERRORS = (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError)

# Text that matches none of these patterns has nothing to decode.
DECODABLE_PATTERNS = (
    _BASE64_PATTERN,
    "|".join(
        [
            _PERCENT_ESCAPE_PATTERN,
            _UNICODE_PATTERN,
            _UTF8_PATTERN,
            _UTF16_PATTERN,
            *(magic for magic, _ in _COMPRESSION_FORMATS.values()),
        ]
    ),
)


@dataclass(frozen=True)
class Layer:
    """Original text, or decoded text with its encoding and a span mapping to the outer layer.

    For decompressed data, ``text`` may be only a prefix of the content ``stream`` yields in chunks.
    """

    text: str
    encoding: str | None = None
    outer: "Layer | None" = None
    in_outer: Callable[[int, int], Span] | None = None
    stream: Callable[[int], Iterator[bytes]] | None = None

    def chunks(self) -> Iterator["Layer"]:
        """Yield the full content, reading a stream in overlapping chunks until EOF or an error."""
        if self.stream is None:
            yield self
            return
        text = ""
        try:
            for chunk in self.stream(_CHUNK_BYTES):
                text = text[-_OVERLAP_BYTES:] + chunk.decode("latin-1")
                yield Layer(text, self.encoding, self.outer, self.in_outer)
        except _DECOMPRESSION_ERRORS:
            yield self

    def _outwards(self) -> Iterator["Layer"]:
        layer = self
        while layer.outer is not None:
            yield layer
            layer = layer.outer

    @property
    def encodings(self) -> tuple[str, ...]:
        return tuple(layer.encoding for layer in self._outwards())[::-1]

    def in_original(self, start: int, end: int) -> Span:
        for layer in self._outwards():
            start, end = layer.in_outer(start, end)
        return start, end


def unwrap(layer: Layer, get_byte_limit: Callable[[], int]) -> Iterator[Layer]:
    """Yield the direct child layers. Decompression stops just past ``get_byte_limit()`` bytes."""
    yield from _unescape(
        layer, "url", _PERCENT_ESCAPE_PATTERN, lambda match: chr(int(match[1], 16))
    )
    yield from _unescape(layer, "unicode", _UNICODE_PATTERN, _normalize_character)
    yield from _unescape(
        layer, "utf8", _UTF8_PATTERN, lambda match: match[0].encode("latin-1").decode()
    )
    yield from _unescape(layer, "folded", _LINE_WRAP_PATTERN, lambda match: "")
    yield from _decode_utf16(layer)
    yield from _decode_base64(layer)
    yield from _decompress(layer, get_byte_limit)


def _normalize_character(match: re.Match) -> str:
    if match.lastindex:
        return chr(int(match[match.lastindex], 10 if match.lastindex == 1 else 16))
    if match[0].startswith("&"):
        return html.unescape(match[0])
    if match[0].startswith("\\"):
        return match[0][1]
    return (
        "" if match[0] in _INVISIBLE_CHARS else chr(ord(match[0]) - _FULL_WIDTH_SHIFT)
    )


def _unescape(
    layer: Layer, encoding: str, pattern: str, decode: Callable[[re.Match], str]
) -> Iterator[Layer]:
    """Replace all escapes of one kind in place, since a secret may be only partly escaped."""
    # Per escape: decoded start and end offsets, and the cumulative number of characters removed.
    starts, ends, shifts = [], [], [0]

    def replace(match: re.Match) -> str:
        decoded = decode(match)
        starts.append(match.start() - shifts[-1])
        ends.append(starts[-1] + len(decoded))
        shifts.append(match.end() - ends[-1])
        return decoded

    def to_outer_span(start: int, end: int) -> Span:
        return (
            start + shifts[bisect_right(ends, start)],
            end + shifts[bisect_left(starts, end)],
        )

    text = re.sub(pattern, replace, layer.text)
    if starts and text:
        yield Layer(text, encoding, layer, to_outer_span)


def _decode_utf16(layer: Layer) -> Iterator[Layer]:
    if "\0" in layer.text:
        for match in re.finditer(_UTF16_PATTERN, layer.text):
            yield Layer(
                match[0][::2], "utf16", layer, partial(_utf16_span, match.start())
            )


def _utf16_span(first: int, start: int, end: int) -> Span:
    return first + 2 * start, first + 2 * end - 1


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each Base64 run at all four alignments, since it may have an unrelated prefix."""
    for match in re.finditer(_BASE64_PATTERN, layer.text):
        for first in range(match.start(), match.start() + 4):
            encoded = layer.text[first : match.end()]
            trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
            data = base64.urlsafe_b64decode(trimmed + "==")
            yield Layer(
                data.decode("latin-1"), "base64", layer, partial(_base64_span, first)
            )


def _base64_span(first: int, start: int, end: int) -> Span:
    return first + start * 4 // 3, first + (end * 4 + 2) // 3


def _decompress(layer: Layer, get_byte_limit: Callable[[], int]) -> Iterator[Layer]:
    """Yield a layer for each embedded compressed stream.

    Decompressed bytes have no exact source offset, so every span maps to the range from the start
    of the stream to the end of the outer text.
    """
    data = memoryview(layer.text.encode("latin-1", errors="replace"))
    for encoding, (magic, read) in _COMPRESSION_FORMATS.items():
        for match in re.finditer(magic, layer.text):
            read_chunks = partial(read, data[match.start() :])
            try:
                content = next(read_chunks(get_byte_limit() + 1), b"").decode("latin-1")
            except _DECOMPRESSION_ERRORS:
                continue
            if content:
                stream_span = match.start(), len(data)
                yield Layer(
                    content,
                    encoding,
                    layer,
                    lambda *_, span=stream_span: span,
                    read_chunks,
                )
