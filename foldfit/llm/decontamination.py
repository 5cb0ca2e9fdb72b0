"""Find benchmark text in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A document containing the window contains all
of them, so with shingles ordered by corpus frequency, the prefix filter needs only the rarest one.
That shingle is the join key. Length and position filters prune impossible alignments, and the
remaining candidates are verified word for word.

The corpus is scanned twice, to count shingles and to match them, and its text is never shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from foldfit.llm.expressions import (
    merge_spans,
    join_word_slice,
    normalized_words,
    shingle_hash,
    span,
    total_span_length,
    with_shingles,
)
from foldfit.llm.joins import split_for_broadcast, document_key, exclude_documents
from foldfit.operators.lookup import BROADCAST_BYTES
from foldfit.sources.folders import materialize
from foldfit.sources.tables import repartition_small_scan


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 3,
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Report where windows of the benchmark (``item_id``, ``text``) occur in each document.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. ASCII
    case and punctuation are ignored. The result has ``doc_id``, ``n_words``, ``spans`` (zero-based
    ranges of matched words), ``n_hit`` (the matched word count), ``item_ids`` (sorted) and
    ``contaminated`` (true if there are matches covering at least ``min_percent`` of the document).

    The benchmark is broadcast in blocks of ``block_bytes``, each requiring two corpus scans.
    Neither ``block_bytes`` nor ``shingle_words`` affects the result.

    Texts are searched in full, and null or empty text has no words. Duplicate rows in either table
    count once. A document with a null id is reported under null; an item with a null id still
    matches but is omitted from ``item_ids``.
    """
    report = _build_contamination_report(
        docs, benchmark, window_words, min_percent, shingle_words, block_bytes
    )
    return report.select("key.doc_id", *report.drop("key").columns)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 3,
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, without deduplicating the rest."""
    report = _build_contamination_report(
        docs, benchmark, window_words, min_percent, shingle_words, block_bytes
    )
    return exclude_documents(docs, report.where("contaminated"))


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    shingle_words: int,
    block_bytes: int,
) -> DataFrame:
    if min(window_words, shingle_words) < 1:
        raise ValueError("windows and shingles need at least one word")
    corpus = repartition_small_scan(docs.select("doc_id", "text")).select(
        document_key().alias("key"), normalized_words("text").alias("words")
    )
    windows = _build_benchmark_windows(benchmark, window_words, shingle_words)
    window_bytes = octet_length("window") + 16 * col("length")
    blocks = split_for_broadcast(windows, window_bytes, block_bytes)
    occurrences = reduce(
        DataFrame.union, (_find_occurrences(corpus, block) for block in blocks)
    )

    doc_matches = occurrences.groupBy("key", "n_words").agg(
        merge_spans(collect_set("span")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_hit = col("n_hit")
    return doc_matches.withColumn("n_hit", total_span_length("spans")).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct windows with their ``length`` and shingle ``width``."""
    items = benchmark.select("item_id", normalized_words("text").alias("words"))
    length = least(size("words"), lit(window_words))
    starts = explode(sequence(lit(0), size("words") - length))
    exploded = items.where(size("words") > 0).withColumn("start", starts)
    return exploded.select(
        "item_id",
        join_word_slice("words", col("start"), length).alias("window"),
        length.alias("length"),
        least(length, lit(shingle_words)).alias("width"),
    ).distinct()


def _select_prefix_shingles(
    corpus_shingles: DataFrame, windows: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle as ``prefix``, breaking ties by lowest ``offset``."""
    offsets = explode(sequence(lit(0), col("length") - col("width")))
    shingle = shingle_hash(split("window", " "), col("offset"), col("width"))
    window_shingles = windows.withColumn("offset", offsets).withColumn(
        "shingle", shingle
    )
    shingle_keys = broadcast(window_shingles.select("shingle").distinct())
    counts = (
        corpus_shingles.join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    sort_key = struct(
        coalesce("count", lit(0)), "offset", col("shingle").alias("prefix")
    )
    return (
        window_shingles.join(broadcast(materialize(counts)), "shingle", "left")
        .groupBy("item_id", "window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .select("item_id", "window", "length", "rarest.offset", "rarest.prefix")
    )


def _find_occurrences(corpus: DataFrame, windows: DataFrame) -> DataFrame:
    """Return a row with a ``span`` for each window match, and at least one row per document."""
    widths = windows.agg(collect_set("width")).first()[0] or [1]
    shingles = with_shingles(corpus, sorted(widths))
    prefixes = broadcast(_select_prefix_shingles(shingles, windows))

    n_words, length = size("words"), col("length")
    start = col("position") - col("offset")
    in_bounds = (length <= n_words) & start.between(0, n_words - length)
    is_exact_match = when(
        in_bounds, join_word_slice("words", start, length) == col("window")
    )
    joined = shingles.join(
        prefixes, (col("shingle") == col("prefix")) & is_exact_match, "left"
    )

    has_match = col("window").isNotNull()
    return joined.where(has_match | (coalesce("position", lit(0)) == 0)).select(
        "key",
        n_words.cast("long").alias("n_words"),
        when(has_match, span(start, start + length)).alias("span"),
        "item_id",
    )
