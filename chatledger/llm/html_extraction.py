"""Extract article text from web pages using a recurrent model that labels their text blocks."""

from functools import partial
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.block_labeller import BlockLabeller, PageBatch
from chatledger.llm.frames import restore_columns, stash_columns, sanitize_text
from chatledger.llm.html_blocks import leaf_blocks
from chatledger.llm.html_supervision import generate_training_examples
from chatledger.llm.sampling import hash_sample
from chatledger.llm.tasks import make_text_udf

_BATCH_PAGES = 32


def train_labeller(
    pages: DataFrame,
    html_column: str = "html",
    sample_size: int = 200,
    max_page_bytes: int = 250_000,
    layouts: int = 1600,
    epochs: int = 6,
) -> BlockLabeller:
    """Train the labeller on a bounded sample of pages, labelled from their markup, plus ``layouts`` synthetic pages.

    The sample is the ``sample_size`` pages with the smallest hashes among those of at most
    ``max_page_bytes``. If it is empty or has no semantic markup, only the synthetic pages are used.
    """
    eligible = pages.select(sanitize_text(html_column).alias("html")).filter(
        F.octet_length("html") <= max_page_bytes
    )
    sample = hash_sample(eligible, sample_size).collect()
    examples = list(
        generate_training_examples(sorted(page for (page,) in sample), layouts)
    )
    Random(0).shuffle(examples)
    batches = [
        tuple(zip(*examples[start : start + _BATCH_PAGES]))
        for start in range(0, len(examples), _BATCH_PAGES)
    ]
    labeller = BlockLabeller()
    labeller.fit(
        [(PageBatch.of(blocks), np.concatenate(labels)) for blocks, labels in batches],
        epochs,
    )
    return labeller


def extract_articles(
    pages: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the blocks of each full page that the labeller classifies as article content.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line between them. Returns one row per input row. Pages that are null, empty or
    have no article produce an empty string. Unclosed and misnested tags are tolerated.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(article_texts, labeller), "string"
    )
    return restore_columns(
        stash_columns(pages, article=extract_udf(sanitize_text(html_column))),
        pages,
        {"text": F.col("article")},
    )


def article_texts(labeller: BlockLabeller, pages: pa.Array) -> pa.Array:
    """Extract the article text from each page in a batch."""
    page_blocks = [leaf_blocks(page) for page in pages.to_pylist()]
    if not any(page_blocks):
        return pa.array([""] * len(pages))
    batch = PageBatch.of(page_blocks)
    is_article = (labeller.logits(batch) > 0).tolist()
    articles = (
        compress(blocks, is_article[start:end])
        for blocks, (start, end) in zip(page_blocks, pairwise(batch.bounds))
    )
    return pa.array(
        ["\n\n".join(block.text for block in article) for article in articles]
    )
