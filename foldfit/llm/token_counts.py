"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as one symbol per character. A heap orders adjacent pairs by merge rank, and a
linked list tracks the remaining symbols. The token count is the number of initial symbols minus the
number of merges.
"""

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from foldfit.llm.batches import slice_batches
from foldfit.llm.expressions import null_to_empty
from foldfit.sources.tables import repartition_small_scan

Merges = Mapping[tuple[int, int], tuple[int, int]]

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_TOMBSTONE = -1
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, in a single pass.

    ``tokenizer_file`` is a BPE ``tokenizer.json`` on the driver. Counts match the ``tokenizers``
    library without added special tokens, truncation or padding; a special token that appears in the
    text counts as one token. Texts are counted in full, and null is treated as empty. Duplicate
    rows and rows with a null id each produce their own output row.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, which also preserves the counter's cache.
        vocabulary = broadcast_vocabulary.value
        if "counter" not in vocabulary:
            vocabulary["counter"] = TokenCounter(**vocabulary)
        for batch in slice_batches(batches, "text"):
            n_tokens = vocabulary["counter"].count_texts(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            )

    text = null_to_empty("text")
    texts = repartition_small_scan(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"),
        octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def read_vocabulary(tokenizer_file: str) -> dict:
    """Load the ``TokenCounter`` arguments, rejecting options that would give incorrect counts."""
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[name] for t in added_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"{tokenizer_file} is not plain BPE: {unsupported or model['type']}"
        )

    ids = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return {
        "ids": ids,
        "merges": {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        },
        "word_end": model.get("end_of_word_suffix") or "",
        "specials": [token["content"] for token in added_tokens],
        "splitter": json.dumps(spec | {"model": empty_model, "added_tokens": []}),
    }


def count_bpe_tokens(symbols: list[int], merges: Merges) -> int:
    """Count the symbols left after applying all merges, lowest rank first and then leftmost.

    ``merges`` maps each pair to its rank and merged symbol. ``symbols`` is modified in place.
    """
    size = len(symbols)
    pairs = map(merges.get, zip(symbols, symbols[1:]))
    heap = [(merge, pos) for pos, merge in enumerate(pairs) if merge]
    heapify(heap)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    n_merges = 0
    while heap:
        merge, left = heappop(heap)
        right = next_pos[left]
        if right == size or merges.get((symbols[left], symbols[right])) != merge:
            continue
        n_merges += 1
        symbols[left], symbols[right] = merge[1], _TOMBSTONE
        before, after = prev_pos[left], next_pos[right]
        next_pos[left], prev_pos[after] = after, left
        if before >= 0 and (pair := merges.get((symbols[before], symbols[left]))):
            heappush(heap, (pair, before))
        if after < size and (pair := merges.get((symbols[left], symbols[after]))):
            heappush(heap, (pair, left))
    return size - n_merges


class TokenCounter:
    """BPE token counter with a word cache. Uses the tokenizer's normalizer and pre-tokenizer."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: Merges,
        word_end: str,
        specials: list[str],
        splitter: str,
    ):
        self._ids = ids
        self._merges = merges
        self._word_end = word_end
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        tokenizer = Tokenizer.from_str(splitter)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_spaces = self._words("a b\t\n\v\f\r. .") == ["a", "b", ".", "."]
        self._chunk_counts: dict[str, int] = {}
        self._word_counts: dict[str, int] = {}

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        If whitespace only separates tokens, each distinct whitespace-delimited chunk is processed
        once.
        """
        if not self._drops_spaces:
            return np.array(
                [self._count_chunk(text) for text in texts.to_pylist()], np.int64
            )
        chunks = pc.ascii_split_whitespace(texts)
        encoded = chunks.flatten().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._chunk_counts.get
        counts = np.fromiter(
            (get_cached(chunk) or self._count_chunk(chunk) for chunk in distinct), int
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(counts[encoded.indices.to_numpy()])]
        )
        return np.diff(prefix_sums[chunks.offsets.to_numpy()])

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _count_chunk(self, chunk: str) -> int:
        parts = self._specials.split(chunk)
        count = len(parts) - 1
        for part in parts:
            for word in self._words(part):
                count += self._word_counts.get(word) or self._count_word(word)
        return _cache_count(self._chunk_counts, chunk, count)

    def _count_word(self, word: str) -> int:
        char_ids = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
        symbols = [symbol for symbol in char_ids if symbol is not None]
        return _cache_count(
            self._word_counts, word, count_bpe_tokens(symbols, self._merges)
        )


def _cache_count(cache: dict[str, int], word: str, count: int) -> int:
    if len(word) <= _MAX_CACHED_WORD_LENGTH:
        if len(cache) >= _MAX_CACHED_WORDS:
            cache.clear()
        cache[word] = count
    return count
