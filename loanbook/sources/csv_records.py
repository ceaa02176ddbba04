"""Split a byte range of a CSV file into records on an executor, using ``csv_syntax`` rules."""

import codecs
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from loanbook.storage.task_files import resolve_path

# Compressed files are not splittable and must be read from the beginning.
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)$"
# A longer record would not fit in task memory and almost always indicates an unclosed quote.
MAX_RECORD_BYTES = 256 * 1024 * 1024
RECORD_TOO_LONG = "a record is too long to read; probably a quote is not closed"
_READ_BYTES = 4 * 1024 * 1024
_RECORD_PATTERN = re.compile(rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"?|")++')


class RecordSplit(NamedTuple):
    """A chunk split into the previous record's remainder (``rest``) and new ``records``."""

    rest: bytes
    records: list[bytes]
    ends_in_quotes: bool


def cut(chunk: bytes, starts_in_quotes: bool) -> RecordSplit:
    matches = _RECORD_PATTERN.findall(b'"' * starts_in_quotes + chunk + b"\n")
    ends_in_quotes = bool(matches) and matches[-1].endswith(b"\n")
    if ends_in_quotes:
        matches[-1] = matches[-1][:-1]
    remainder = matches.pop(0)[1:] if starts_in_quotes else b""
    return RecordSplit(
        remainder, [record for record in matches if record != b"\r"], ends_in_quotes
    )


class LineReader:
    """Read complete lines, beginning with the first that starts at or after a byte offset."""

    def __init__(
        self, stream: io.BufferedReader, start: int, max_record_bytes: int
    ) -> None:
        self._stream = stream
        self._limit = max_record_bytes
        self.position = 0
        if start:
            self.position = stream.seek(start - 1) + len(self._rest_of_line())

    def up_to(self, end: float, step: int = _READ_BYTES) -> Iterator[bytes]:
        """Yield the lines that start before ``end``, in chunks of about ``step`` bytes."""
        while self.position < end and (
            chunk := self._stream.read(min(end - self.position, step))
        ):
            if not chunk.endswith(b"\n"):
                chunk += self._rest_of_line()
            is_first_chunk, self.position = self.position == 0, self.position + len(
                chunk
            )
            while is_first_chunk and chunk.startswith(codecs.BOM_UTF8):
                chunk = chunk[len(codecs.BOM_UTF8) :]
            yield chunk

    def finish(self, record: bytes) -> bytes:
        """Complete a partial record that ends inside a quoted field, reading line by line."""
        parts, size = [record], len(record)
        for line in self.up_to(float("inf"), step=1):
            remainder, _, in_quotes = cut(line, starts_in_quotes=True)
            parts.append(remainder)
            size += len(remainder)
            if size > self._limit:
                raise OSError(RECORD_TOO_LONG)
            if not in_quotes:
                break
        return b"".join(parts)

    def records(
        self, end: float, in_quotes: bool, step: int = _READ_BYTES
    ) -> Iterator[list[bytes]]:
        """Yield batches of complete records starting before ``end``, reading past it if needed."""
        for chunk in self.up_to(end, step):
            _, records, in_quotes = cut(chunk, in_quotes)
            if records:
                if in_quotes:
                    records[-1], in_quotes = self.finish(records[-1]), False
                yield records

    def _rest_of_line(self) -> bytes:
        line = self._stream.readline(self._limit + 1)
        if len(line) > self._limit:
            raise OSError(RECORD_TOO_LONG)
        return line


@contextmanager
def open_lines(path: str, start: int, max_record_bytes: int) -> Iterator[LineReader]:
    filesystem, location = resolve_path(path)
    source = (
        filesystem.open_input_file(location)
        if start
        else filesystem.open_input_stream(location)
    )
    with io.BufferedReader(source, 64 * 1024) as stream:
        yield LineReader(stream, start, max_record_bytes)
