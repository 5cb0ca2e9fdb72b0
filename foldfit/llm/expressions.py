"""Spark column expressions for tokenization, shingling and spans."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

# All ASCII characters except a-z and digits. A-Z is lowercased before tokenization.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = octet_length(text) == F.length(text)
    translated = translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return when(is_ascii, lower(text)).otherwise(translated)


def normalized_words(text: Column | str) -> Column:
    """Split text into words, ignoring ASCII case and punctuation. Null gives an empty array."""
    # In Java, matching the separators is three times as fast as matching the words between them.
    return array_remove(split(ascii_lower(null_to_empty(text)), f"[{SEPARATORS}]+"), "")


def join_word_slice(words: Column | str, start: Column, length: Column) -> Column:
    """Join ``length`` words with spaces, beginning at the zero-based index ``start``."""
    return array_join(F.slice(words, start + 1, length), " ")


def shingle_hash(words: Column | str, start: Column, width: Column) -> Column:
    """Hash ``width`` words beginning at ``start``, consistently with ``with_shingles``."""
    return xxhash64(F.slice(words, start + 1, width))


def with_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and width, each with a ``shingle`` hash.

    The shingle is null where it would extend past the last word, and a row without words is kept
    with a null position. Follow this with a broadcast join: within one codegen stage the exploded
    rows share their ``words`` array, whereas a shuffle would copy it for each row.
    """
    position = col("position")
    hashes = [
        when(
            position + width <= size("words"),
            xxhash64(
                "word", *(get("words", position + offset) for offset in range(1, width))
            ),
        )
        for width in widths
    ]
    exploded = df.select("*", posexplode_outer("words").alias("position", "word"))
    shingle = hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    return exploded.withColumn("shingle", shingle).drop("word")


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        last_index = size(starts) - 1
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (end < get(starts, i + 1))
        )
        return zip_with(merged_starts, merged_ends, span)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return evaluate_once(
        struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def total_span_length(spans: Column | str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small config table from a literal in the query plan, avoiding Python workers."""
    rows = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))
