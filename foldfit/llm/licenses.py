"""Find license names and notices in a corpus by aligning matching word n-grams.

Each n-gram shared by a document and a template lies on an alignment diagonal: its position in the
document minus its position in the template. All hits for a verbatim notice fall on one diagonal.
Insertions and deletions shift later hits to a nearby diagonal, so nearby diagonals are merged into
a band before the span is scored.

The corpus is scanned once. Only n-gram hits and one row per document are shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from foldfit.llm.expressions import (
    create_literal_table,
    join_word_slice,
    normalized_words,
    shingle_hash,
    with_shingles,
)
from foldfit.llm.joins import split_for_broadcast, document_key
from foldfit.llm.license_templates import TEMPLATES, LicenseTemplate
from foldfit.sources.tables import repartition_small_scan

_DOCUMENT_COLUMNS = ("key", "n_words")


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license template ``matches`` for each document.

    Each match has a ``start`` and ``end`` (zero-based word offsets, end exclusive), the template's
    ``name`` and ``label``, and a ``score``: the number of matching words divided by the length of
    the template or the span, whichever is longer. ASCII case and punctuation are ignored. Fuzzy
    templates tolerate up to ``max_shift`` words inserted or deleted at one position.

    Matches are sorted by position, then name, and may overlap. Texts are searched in full; null or
    empty texts have zero words. Duplicate rows yield one result, and null ids are preserved.
    """
    corpus_df = repartition_small_scan(docs_df.select("doc_id", "text")).select(
        document_key().alias("key"), normalized_words("text").alias("words")
    )
    ngrams_df = _build_template_ngrams(docs_df.sparkSession, templates, ngram_size)
    ngram_blocks = split_for_broadcast(ngrams_df, octet_length(to_json(struct("*"))))
    hits_df = reduce(
        DataFrame.union,
        (_match_ngrams(corpus_df, block_df) for block_df in ngram_blocks),
    )
    bands_df = _merge_diagonal_bands(hits_df, max_shift)

    span_length = col("end") - col("start")
    score = col("n_agreeing") / greatest(col("template.n_words"), span_length)
    match = struct(
        "start", "end", "template.name", "template.label", score.alias("score")
    )
    valid_matches = collect_list(when(score >= col("template.min_score"), match))
    matches_df = bands_df.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(valid_matches).alias("matches")
    )
    return matches_df.select("key.doc_id", "n_words", "matches")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Explode templates into word n-grams. A template shorter than ``ngram_size`` yields one."""
    schema = "name string, label string, text string, min_score double"
    templates_df = create_literal_table(
        spark, (template._asdict() for template in templates), schema
    )
    tokenized_df = templates_df.withColumn("words", normalized_words("text")).where(
        size("words") > 0
    )
    n_words, offset = size("words"), col("offset")
    width = least(n_words, lit(ngram_size))
    return tokenized_df.withColumn(
        "offset", explode(sequence(lit(0), n_words - width))
    ).select(
        struct("name", "label", "min_score", n_words.alias("n_words")).alias(
            "template"
        ),
        offset,
        width.alias("width"),
        shingle_hash("words", offset, width).alias("gram_hash"),
        join_word_slice("words", offset, width).alias("gram"),
    )


def _match_ngrams(corpus_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Return one row per exact n-gram match, keeping at least one row per document."""
    widths = ngrams_df.agg(collect_set("width")).first()[0] or [1]
    position = col("position")
    same_hash = col("shingle") == col("gram_hash")
    same_words = join_word_slice("words", position, col("width")) == col("gram")
    shingles_df = with_shingles(corpus_df, sorted(widths))
    joined_df = shingles_df.join(broadcast(ngrams_df), same_hash & same_words, "left")
    return joined_df.where(
        col("gram").isNotNull() | (coalesce(position, lit(0)) == 0)
    ).select(
        "key",
        size("words").cast("long").alias("n_words"),
        "template",
        "width",
        "offset",
        (position - col("offset")).alias("diagonal"),
    )


def _merge_diagonal_bands(hits_df: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into bands and return each band's span and matching word count."""
    diagonal = col("diagonal")
    hit_offsets = collect_set("offset")
    covered_positions = transform(
        hit_offsets, lambda offset: sequence(offset, offset + col("width") - 1)
    )
    diagonals_df = hits_df.groupBy(
        *_DOCUMENT_COLUMNS, "template", "width", "diagonal"
    ).agg(array_distinct(flatten(covered_positions)).alias("in_template"))

    # Cap the shift at a quarter of the template length so consecutive copies match separately.
    capped_shift = least(lit(max_shift), col("template.n_words") / 4)
    allowed_shift = when(col("template.min_score") < 1, capped_shift).otherwise(0)
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    same_template = lag("template").over(doc_window) == col("template")
    same_band = same_template & (
        diagonal - lag(diagonal).over(doc_window) <= allowed_shift
    )
    banded_df = (
        diagonals_df.withColumn("opens", when(same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(doc_window))
        .withColumn(
            "in_document", transform("in_template", lambda offset: offset + diagonal)
        )
    )
    return banded_df.groupBy(*_DOCUMENT_COLUMNS, "template", "band").agg(
        F.min(array_min("in_document")).alias("start"),
        (F.max(array_max("in_document")) + 1).alias("end"),
        least(
            _count_distinct_positions("in_template"),
            _count_distinct_positions("in_document"),
        ).alias("n_agreeing"),
    )


def _count_distinct_positions(positions_col: str) -> Column:
    return size(array_distinct(flatten(collect_list(positions_col))))
