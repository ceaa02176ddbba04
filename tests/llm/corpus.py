"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ren tus ví ßo 里 na pe or ul dri fa zon eb".split()
# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = """id variant row count n_words kept spans signals found length offset signature start
    block held_out longest main doc cut""".split()


def prose(num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.getrandbits(30)}x"
    return " ".join(words)


def make_edge_case_rows():
    """Return null, empty, blank, huge and repetitive texts, with null, extreme and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\v\f "),
        (9004, "One"),
        (9005, "z" * 30_000),
        (9006, prose(30_000, "long")),
        (9007, "again and " * 3_000),
        (9008, "nul\0 byte and 😀 İstanbul K\x1fend\n\nend\nend"),
        (9009, prose(80, "twice")),
        (9009, prose(80, "twice")),
        (9010, prose(70, "one text")),
        (9010, prose(70, "another text")),
        (None, prose(90, "no id")),
        (None, None),
        (-(2**63), prose(60, "lowest id")),
    ]


def documents(spark, rows, id_column="doc_id", text_column="text"):
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = {
        id_column: pa.array(ids, pa.int64()),
        text_column: pa.array(texts, pa.string()),
    }
    table |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def read_sample_rows(data_dir, table="documents"):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def plain(value):
    """Recursively convert Rows and lists to tuples."""
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def assert_rows(df, expected):
    actual, expected = (
        sorted(map(plain, rows), key=repr) for rows in (df.collect(), expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row == expected_row
        ), f"{actual_row!r:.500} should be {expected_row!r:.500}"
