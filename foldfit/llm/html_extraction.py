"""Extract the main text of web pages with a recurrent block classifier.

Each page is parsed into a sequence of leaf text nodes. A bidirectional LSTM scores each leaf from
its hashed tag path and hashed words, using the whole page as context. A block is classified as main
content if the sum of its leaves' logits, weighted by word count, is positive.
"""

import random
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from foldfit.llm.batches import slice_batches
from foldfit.llm.expressions import null_to_empty
from foldfit.llm.html_blocks import Block, parse_blocks
from foldfit.llm.lstm import (
    TokenBags,
    ForwardPass,
    SequenceBatch,
    Weights,
    fit,
    initialize_weights,
)
from foldfit.llm.starter_pages import generate_synthetic_pages
from foldfit.sources.tables import repartition_small_scan

_PATH_BUCKETS = 1 << 15
_WORD_BUCKETS = 1 << 13
_N_MEASURES = 6
_PAGES_PER_STEP, _STEP_SIZE = 32, 0.02
_SLICE_BYTES = 1 << 20


def extract_main_text(pages_df: DataFrame, weights: Weights) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text``, ``n_chars``.

    The text contains the page's content blocks in order, one per line, with character references
    decoded and whitespace collapsed. Pages are processed in full, in one pass without a shuffle.
    Null, empty or textless HTML yields an empty string, and blocks that score exactly zero are
    dropped. Duplicate rows and rows with a null id or url each produce their own output row.
    """
    broadcast_weights = pages_df.sparkSession.sparkContext.broadcast(weights)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            html = batch["html"]
            texts = pa.array(
                extract_page_texts(html.to_pylist(), broadcast_weights.value), html.type
            )
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        null_to_empty("html").alias("html"),
    )
    text_df = repartition_small_scan(html_df).mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def train_labeller(
    labelled_df: DataFrame, max_pages: int = 2000, epochs: int = 3, seed: int = 0
) -> Weights:
    """Train a labeller on pages with ``html`` and their main ``text`` (one block per line).

    Inputs with more than ``max_pages`` rows are downsampled to that size by hash. Rows with a null
    in either column are ignored.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    sample_df = valid_df.orderBy(xxhash64("html", "text")).limit(max_pages)
    return _fit_labeller(sample_df.collect(), epochs, seed)


@cache
def starter_labeller() -> Weights:
    """Train a labeller for common layouts on synthetic pages. Takes seconds; cached per process."""
    return _fit_labeller(generate_synthetic_pages(2400), epochs=3, seed=0)


def extract_page_texts(pages: Sequence[str], weights: Weights) -> list[str]:
    """Return the main text of each HTML page in a local batch."""
    parsed_pages = [parse_blocks(html) for html in pages]
    if not any(parsed_pages):
        return [""] * len(pages)
    sequences = _encode_pages(parsed_pages)
    weighted_logits = ForwardPass(weights, sequences).logits * sequences.words.sizes
    content_flags = iter(
        np.bincount(_leaf_block_indices(parsed_pages), weighted_logits) > 0
    )
    return [
        "\n".join([block.text for block in blocks if next(content_flags)])
        for blocks in parsed_pages
    ]


def _fit_labeller(pages: Sequence[tuple[str, str]], epochs: int, seed: int) -> Weights:
    # Batch pages of similar length, since the longest page determines a training step's run time.
    pages = sorted(pages, key=lambda page: page[0].count("<"))
    batches = []
    for start in range(0, len(pages), _PAGES_PER_STEP):
        html_pages, texts = zip(*pages[start : start + _PAGES_PER_STEP])
        parsed_pages = [parse_blocks(html) for html in html_pages]
        target_lines = [set(text.split("\n")) for text in texts]
        labels = [
            block.text in lines
            for blocks, lines in zip(parsed_pages, target_lines)
            for block in blocks
        ]
        if labels:
            batches.append(
                (
                    _encode_pages(parsed_pages),
                    np.array(labels)[_leaf_block_indices(parsed_pages)],
                )
            )
    random.Random(seed).shuffle(batches)
    learning_rates = np.linspace(
        _STEP_SIZE, _STEP_SIZE / 10, epochs * len(batches)
    ).tolist()
    steps = (
        (*batch, learning_rate)
        for batch, learning_rate in zip(batches * epochs, learning_rates)
    )
    return fit(
        initialize_weights(_PATH_BUCKETS, _WORD_BUCKETS, _N_MEASURES, seed), steps
    )


def _encode_pages(pages: list[list[Block]]) -> SequenceBatch:
    leaves = [leaf for blocks in pages for block in blocks for leaf in block.leaves]
    paths = _hash_tokens(
        (" ".join(sorted(leaf.path)) for leaf in leaves), _PATH_BUCKETS
    )
    words = _hash_tokens((leaf.text for leaf in leaves), _WORD_BUCKETS)
    block_indices = _leaf_block_indices(pages)
    block_word_counts = np.bincount(block_indices, words.sizes)
    link_word_counts = np.bincount(
        block_indices, words.sizes * np.array(["a" in leaf.path for leaf in leaves])
    )
    is_block_start = np.diff(block_indices, prepend=-1)
    depth_changes = np.array(
        [(block.up, block.down) for blocks in pages for block in blocks]
    )
    features = [
        np.tanh(words.sizes / 20),
        np.tanh(block_word_counts / 20)[block_indices],
        (link_word_counts / block_word_counts)[block_indices],
        is_block_start,
        *np.tanh(np.maximum(depth_changes - 1, 0))[block_indices].T * is_block_start,
    ]
    lengths = np.array([sum(len(block.leaves) for block in blocks) for blocks in pages])
    return SequenceBatch(lengths, paths, words, np.column_stack(features))


def _hash_tokens(texts: Iterable[str], n_buckets: int) -> TokenBags:
    token_lists = [text.encode().lower().split() for text in texts]
    buckets = (
        np.fromiter(map(crc32, chain.from_iterable(token_lists)), np.int64) % n_buckets
    )
    return TokenBags(buckets, np.array([len(tokens) for tokens in token_lists]))


def _leaf_block_indices(pages: list[list[Block]]) -> np.ndarray:
    leaf_counts = [len(block.leaves) for blocks in pages for block in blocks]
    return np.repeat(np.arange(len(leaf_counts)), leaf_counts)
