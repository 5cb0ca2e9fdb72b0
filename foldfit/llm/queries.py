"""Predefined queries that run the operators on a directory of Parquet tables with default settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from foldfit.llm.decontamination import find_contamination
from foldfit.llm.expressions import SEPARATORS
from foldfit.llm.html_extraction import extract_main_text, starter_labeller
from foldfit.llm.license_templates import BASE_PHRASES
from foldfit.llm.licenses import scan_licenses
from foldfit.llm.mixing import MixLevel, MixConfig, mix_sources
from foldfit.llm.quality import evaluate_quality
from foldfit.llm.simhash import find_near_duplicate_groups
from foldfit.llm.starter_urls import generate_synthetic_urls
from foldfit.llm.substring_dedup import cut_repeated_passages
from foldfit.llm.token_counts import count_tokens
from foldfit.llm.url_filters import UrlRule, classify_urls, train_url_model
from foldfit.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Sources for each curated domain; all other sources map to "web".
DOMAIN_SOURCES = {"books": ("src1", "src2", "src3", "src4"), "science": ("src5",)}
DOMAIN_WEIGHTS = {"web": 0.6, "books": 0.3, "science": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 2,048-token context window."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark text and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


_WORDS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^{SEPARATORS}]+'
)"""

CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size, unnest(list_transform(
            range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
        )) AS passage
        FROM items WHERE size > 0
    ), places AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
            range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
        )) AS passage
        FROM docs, (SELECT DISTINCT size FROM windows)
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list(DISTINCT item_id::VARCHAR) AS item_ids
        FROM (
            SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
            FROM places JOIN windows USING (passage)
        ) GROUP BY 1
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
        coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256,
        coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licenses each document names or quotes; "base" means MIT, Apache and GPL names."""
    base_names = [template.name for template in BASE_PHRASES]
    base_matches = F.filter("matches", lambda match: match["name"].isin(base_names))
    scanned = scan_licenses(read_table(spark, sf_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _to_sorted_csv(col("base.label")).alias("base_labels"),
        _to_sorted_csv(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the starter URL model."""
    model = train_url_model(generate_synthetic_urls(spark))
    return classify_urls(read_table(spark, sf_dir, "pages"), model, URL_RULES)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page using the starter block labeller."""
    return extract_main_text(read_table(spark, sf_dir, "pages"), starter_labeller())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the text and source filters."""
    base_rules = array(lit("too_short"), lit("repetitive"))
    return evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
        "host_failure_rate",
        "host_blocked",
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return cut_repeated_passages(read_table(spark, sf_dir, "documents"))


def default_mix() -> MixConfig:
    """Match the corpus word count, weighting by domain and language and uniformly over sources."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    levels = [
        MixLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixLevel("source"),
    ]
    return MixConfig(levels, max_epochs=3)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document sample in the default mix, with its epoch and position in that epoch."""
    samples = mix_sources(read_table(spark, sf_dir, "documents"), default_mix())
    level_cols = [
        col("path")[i].alias(name)
        for i, name in enumerate(("domain", "lang", "source"))
    ]
    return samples.select("doc_id", *level_cols, "n_tokens", "epoch", "draw")


def _to_sorted_csv(strings: Column) -> Column:
    return array_join(sort_array(array_distinct(strings)), ",")
