"""Tests for license scanning: exact matches against a naive search, and fuzzy notice matches."""

import random

import pytest

from foldfit.llm import queries
from foldfit.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    OTHER_PHRASES,
    LicenseTemplate,
)
from foldfit.llm.licenses import scan_licenses
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_operators,
    assert_no_text_is_shuffled,
    reference_tokenize,
    generate_text,
    replace_words,
    create_test_df,
)


def _find_template_matches(text, templates):
    words = reference_tokenize(text)
    return sorted(
        (start, start + len(phrase), template.name, template.label, 1.0)
        for template, phrase in (
            (template, reference_tokenize(template.text)) for template in templates
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def test_finds_every_phrase_occurrence(spark):
    rng = random.Random(0)
    vocabulary = "MIT License, apache general Public lesser x".split()
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT licensé submit license",
        f"{generate_text(100_000, 1)} Apache\nLicense",
    ]
    texts += [
        "mit license " * 3000,
        *(" ".join(rng.choices(vocabulary, k=60)) for _ in range(50)),
    ]
    docs = [
        *enumerate(texts),
        (None, "mit license"),
        (99, "mit-license"),
        (99, "mit-license"),
    ]
    templates = [
        *BASE_PHRASES,
        *OTHER_PHRASES[:4],
        LicenseTemplate("four", "x", "x x x x"),
    ]
    expected = [
        (doc_id, len(reference_tokenize(text)), _find_template_matches(text, templates))
        for doc_id, text in set(docs)
    ]
    assert_rows_equal(
        scan_licenses(create_test_df(spark, docs), templates).collect(), expected
    )


def test_merges_nearby_alignment_diagonals_into_one_span(spark):
    notice = generate_text(40, 1)
    words = notice.split()
    cases = {
        f"{generate_text(5, 2)} {notice} {generate_text(5, 3)}": [(5, 45, 1.0)],
        " ".join([*words[:20], "two", "more", *words[20:]]): [(0, 42, 40 / 42)],
        " ".join([*words[:10], *words[14:]]): [(0, 36, 36 / 40)],
        replace_words(notice, 9, 30): [(0, 40, 38 / 40)],
        f"{notice} {notice}": [(0, 40, 1.0), (40, 80, 1.0)],
        " ".join(words[:20]): [],
        " ".join([*words[:20], generate_text(30, 4), *words[20:]]): [],
        " ".join([*words[20:], *words[:20]]): [],
    }
    scanned_df = scan_licenses(
        create_test_df(spark, enumerate(cases)),
        [LicenseTemplate("n", "n", notice, 0.7)],
    )
    actual = [
        (doc_id, [(m.start, m.end, m.score) for m in matches])
        for doc_id, _, matches in scanned_df.collect()
    ]
    assert_rows_equal(actual, enumerate(cases.values()))


def test_labels_each_standard_notice_correctly(spark):
    docs = [
        (doc_id, f"# {replace_words(notice.text, 5)}")
        for doc_id, notice in enumerate(NOTICES)
    ]
    for row in scan_licenses(create_test_df(spark, docs)).collect():
        assert {match.label for match in row.matches} == {NOTICES[row.doc_id].label}


def test_sample_corpus_matches_reference(spark, typical):
    expected = []
    for doc in typical.dicts("documents"):
        base_matches = _find_template_matches(doc["text"], BASE_PHRASES)
        starts = [match[0] for match in base_matches] or [None]
        labels = ",".join(sorted({match[3] for match in base_matches}))
        n_words = len(reference_tokenize(doc["text"]))
        expected.append(
            (doc["doc_id"], n_words, len(base_matches), starts[0], starts[-1], labels)
        )
    mentions_df = queries.license_mentions(spark, typical.folder)
    assert_no_python_operators(mentions_df)
    assert_no_text_is_shuffled(mentions_df)
    rows = collect_rows(mentions_df)
    assert_rows_equal([row[:6] for row in rows], expected)
    assert all(
        row[5] in row[6] and row[7] == bool(row[6]) for row in rows if "," not in row[5]
    )
    assert {"cc-by-nc", "all-rights-reserved"} <= {row[6] for row in rows}


@pytest.mark.parametrize(
    "docs, templates", [([], BASE_PHRASES), ([(1, "mit license")], [])]
)
def test_empty_documents_or_templates(spark, docs, templates):
    assert_rows_equal(
        scan_licenses(create_test_df(spark, docs), templates).collect(),
        [(1, 2, [])] * len(docs),
    )
