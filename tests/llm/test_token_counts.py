"""Test token counts against the ``tokenizers`` library."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from foldfit.llm import queries
from foldfit.llm.token_counts import count_bpe_tokens, count_tokens, read_vocabulary
from tests.compare import assert_rows_equal, explain_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_test_df


def _get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _compute_expected_counts(tokenizer_file, rows):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(_get_tokenizer_path(tokenizer_file)).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_for_edge_case_long_and_random_texts(spark, name):
    fragments = [*"abeTH'sΣİé1.!< \n\t\u00a0\u0301\u2028\x1c🙂"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|startoftext|><|endoftext|>b <|endoftext| > e\u0301",
        "a" * 100_000,
        generate_text(100_000, 1),
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "one")]
    assert_rows_equal(
        collect_rows(
            count_tokens(create_test_df(spark, rows), _get_tokenizer_path(name))
        ),
        _compute_expected_counts(name, rows),
    )


def test_sample_corpus_counts_match_reference(typical):
    rows = [(doc["doc_id"], doc["text"]) for doc in typical.dicts("documents")]
    expected = [
        (*row, row[2] > 2048)
        for row in _compute_expected_counts(queries.TOKENIZER_FILE, rows)
    ]
    typical.check(queries.token_counts, expected)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    a, b, aa, ab, aab = range(5)
    merges = {(a, b): (0, ab), (a, a): (1, aa), (aa, b): (2, aab)}
    assert count_bpe_tokens([a, a, b], merges) == 2
    assert count_bpe_tokens([a, a, a, b], {(a, a): (0, aa), (aa, b): (1, aab)}) == 3
    assert count_bpe_tokens([], {}) == 0


def test_empty_input_is_counted_without_shuffle(typical):
    empty_df = typical.frame("documents").where("doc_id < 0")
    counts_df = count_tokens(empty_df, _get_tokenizer_path("byte_bpe_50k.json"))
    assert (
        counts_df.columns == ["doc_id", "n_bytes", "n_tokens"]
        and not counts_df.collect()
    )
    assert "hashpartitioning" not in explain_plan(counts_df)


def test_rejects_unsupported_options_that_affect_counts(tmp_path):
    spec = {"model": {"type": "BPE", "byte_fallback": True}, "added_tokens": []}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        read_vocabulary(f"{tmp_path}/other.json")
