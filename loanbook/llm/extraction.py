"""Extract the main text of web pages with a recurrent block labeller.

The labeller is trained on a bounded sample, and its weights (a few hundred kilobytes) are
serialized with the tasks. Each page is parsed and labelled in its input partition, with no shuffle.
"""

from collections.abc import Sequence
from functools import partial
from itertools import compress, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm import arrays
from loanbook.llm.block_labeller import fit_labeller, main_text_probabilities
from loanbook.llm.html_blocks import parse_blocks
from loanbook.llm.lstm import Weights
from loanbook.llm.page_examples import label_from_markup, generate_synthetic_examples
from loanbook.llm.texts import text_udf, utf8

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 250_000
SYNTHETIC_PAGES = 1500
_WORDS_PER_PAGE = 300


def train_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
    practice_pages: int = SYNTHETIC_PAGES,
) -> Weights:
    """Train the labeller on up to ``sample_pages`` pages of at most ``sample_page_bytes`` each.

    Pages are sampled by a hash of ``html``, so the same input gives the same weights. If the sample
    is empty, the labeller trains only on the ``practice_pages`` synthetic pages.
    """
    hash_bucket = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1)))
    eligible_df = pages.select(utf8("html").alias("html")).filter(
        F.length("html") <= sample_page_bytes
    )
    candidates_df = eligible_df.filter(hash_bucket < 2 * sample_pages).distinct()
    sample_df = candidates_df.orderBy(hash_bucket, "html").limit(sample_pages)
    return _fit(
        [row["html"].decode(errors="replace") for row in sample_df.collect()],
        practice_pages,
    )


def _fit(sample: Sequence[str], practice_pages: int = SYNTHETIC_PAGES) -> Weights:
    """Fit the labeller, oversampling any real examples to at least a fifth of the training set."""
    texts = (" ".join(block.text for block in parse_blocks(page)) for page in sample)
    words = [word for text in texts for word in text.split()[:_WORDS_PER_PAGE]]
    labelled = [example for page in sample if (example := label_from_markup(page))]
    oversampled = islice(cycle(labelled), max(len(labelled), practice_pages // 4))
    return fit_labeller(
        [*oversampled, *generate_synthetic_examples(words, practice_pages)]
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add ``text``, ``n_blocks`` and ``n_main_blocks`` columns to ``pages``.

    ``text`` contains the ``html`` blocks labelled as main text, joined by spaces in page order.
    Character references are decoded, and whitespace within a block is collapsed to a single space.

    Null or empty HTML, or a page without main text, gives an empty string. Duplicate rows get the
    same text. Existing columns with these three names are replaced.
    """
    output_cols = ("text", "n_blocks", "n_main_blocks")
    extract_udf = text_udf(
        partial(_extract, weights), "text string, n_blocks long, n_main_blocks long"
    )
    main_content = extract_udf(utf8("html")).alias("main")
    extracted_df = pages.drop(*output_cols).select(
        F.struct("*").alias("row"), main_content
    )
    return extracted_df.select("row.*", "main.*")


def _extract(weights: Weights, sources: pa.Array) -> pa.StructArray:
    pages = [
        parse_blocks(source.decode(errors="replace")) for source in sources.to_pylist()
    ]
    predictions = iter((main_text_probabilities(weights, pages) >= 0.5).tolist())
    main_blocks = [
        list(compress(page, list(islice(predictions, len(page))))) for page in pages
    ]
    return arrays.struct_array(
        text=pa.array([" ".join(block.text for block in page) for page in main_blocks]),
        n_blocks=pa.array(map(len, pages)),
        n_main_blocks=pa.array(map(len, main_blocks)),
    )
