"""Remove exact and near-duplicate passages found in an earlier document, using compact windows.

1. For each of a few hash functions, a Cartesian tree groups a text's runs of ``min_words`` words
   into compact windows that share a min-hash: about one window for every 23 words.
2. Each window is matched to the earliest window with the same min-hash in the corpus, so a passage
   in a million documents produces a million matches rather than an all-pairs comparison.
3. Interval joins find the candidate intervals where enough hashes match the same earlier document.
4. The candidates are verified by comparing their shingles.

The earliest window may belong to an unrelated text, which prevents two true duplicates from
matching. Runs that may be affected are also compared by digest, and whatever remains is then
compared with the other earlier documents that contain its shingles (``near_repeats``). Exact
duplicates are therefore always removed. A near duplicate is found with the probability that enough
of its min-hashes agree, regardless of which documents precede it.

The input is scanned once to estimate its size and then three more times, so it should be a
materialized table.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    inline,
    lag,
    lead,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from foldfit.llm import passages
from foldfit.llm.batches import slice_batches, text_tables, to_utf8_bytes
from foldfit.llm.bundles import (
    PACKED_RECORDS_SCHEMA,
    to_binary_array,
    pack_records,
    choose_bucket_count,
    unpack_records,
)
from foldfit.llm.expressions import merge_spans, evaluate_once, span, total_span_length
from foldfit.llm.joins import (
    KEY_BYTES,
    KEY_TYPE,
    SMALL_BYTES,
    document_key,
    unique_column_name,
)
from foldfit.llm.near_repeats import excerpts_with_cuts, further_cuts
from foldfit.llm.passages import PassageRules
from foldfit.operators.lookup import broadcast_if_small, join_lookup_table
from foldfit.sources.folders import Store, materialize, scratch_tables
from foldfit.sources.tables import repartition_small_scan

_HOT_KEY_THRESHOLD = 8
_STRETCHES_PER_SALT = 1024
_ENTRY_BYTES = 48
_TYPICAL_WORD_BYTES = 6
# Hashing all words of a slice at once uses many times the slice's size in memory.
_SLICE_BYTES = 1024 * 1024
_LOCATION_FIELDS = [("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")]
_WINDOW_DTYPE = np.dtype(
    [*_LOCATION_FIELDS, ("min_hash", "<i8"), ("crowded", "?"), ("follows", "?")]
)
_MATCHES_SCHEMA = """doc_id long, start int, end int, min_hash long, crowded boolean, follows boolean,
    source struct<doc_id: long, start: int, end: int>"""
_HASHED_DOCS_SCHEMA = f"""doc_id long, key {KEY_TYPE}, n_salts long, is_target boolean,
    bounds array<int>, words binary"""
_FINDINGS_SCHEMA = f"""key {KEY_TYPE},
    cuts array<struct<start: int, end: int, source_id: long>>,
    unsettled array<struct<start: int, digest: binary>>,
    n_words long"""


def cut_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each row's text without the passages that occur in a document with a smaller id.

    The result has ``doc_id``, the remaining ``text``, ``n_removed_words``, the removed ``spans``
    (zero-based, end-exclusive word offsets into the original) and the ``source_ids`` they
    duplicate. Words are split on ASCII whitespace and compared ignoring ASCII case. Each removed
    word is dropped with its trailing whitespace, and all other text is preserved. Duplicates within
    a single document are kept.

    Texts are not truncated. Null, empty and short texts, and rows with a null id, are returned
    unchanged. Rows that share an id are never deduplicated against each other.
    """
    joined, cuts = _with_cuts(docs.select("doc_id", "text"), rules)
    spans = coalesce(cuts["spans"], array())
    return joined.select(
        col("doc_id").cast("long"),
        _remaining_text(cuts).alias("text"),
        total_span_length(spans).alias("n_removed_words"),
        spans.alias("spans"),
        coalesce(cuts["source_ids"], array()).alias("source_ids"),
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Deduplicate ``text`` like ``cut_repeated_passages`` and drop fully duplicated rows."""
    joined, cuts = _with_cuts(docs, rules)
    remaining = joined.where(
        cuts.isNull() | (total_span_length(cuts["spans"]) < cuts["n_words"])
    )
    return remaining.withColumn("text", _remaining_text(cuts)).drop(cuts)


def _with_cuts(docs: DataFrame, rules: PassageRules) -> tuple[DataFrame, Column]:
    """Add a column of the spans to remove (null if none); return the DataFrame and that column."""
    texts = docs.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    texts = texts.withColumn("doc_id", col("key.doc_id")).where(
        col("doc_id").isNotNull()
    )
    spark = docs.sparkSession
    with text_tables(spark) as text_store:
        with scratch_tables(spark) as store:
            with scratch_tables(spark) as temp_store:
                matches = _match_windows(texts, rules, temp_store)
                intervals = store(_join_intervals(matches, rules))
                shared = store(_find_shared_intervals(matches, rules))
            hashed = store(_hash_candidate_documents(texts, intervals, shared, store))
            with scratch_tables(spark) as temp_store:
                findings = temp_store(
                    _verify_intervals(hashed, intervals, rules, temp_store)
                )
                cuts = text_store(_collect_cuts(findings, rules, temp_store))
            spans = cuts.select("key", "cuts.spans")
            excerpts = text_store(
                excerpts_with_cuts(_extract_excerpts(hashed, rules), spans)
            )
        extra_cuts = further_cuts(excerpts, rules, text_store)
        cuts = materialize(
            _merge_cuts(cuts.unionByName(_group_cuts_by_document(extra_cuts)))
        )

    key_col = unique_column_name(docs, "key")
    cuts_col = unique_column_name(docs, "cuts")
    cut_bytes = 2 * KEY_BYTES + 32 * size("cuts.spans") + 8 * size("cuts.source_ids")
    cuts = broadcast_if_small(cuts, cut_bytes, SMALL_BYTES).toDF(key_col, cuts_col)
    return docs.withColumn(key_col, document_key()).join(cuts, key_col, "left").drop(
        key_col
    ), col(cuts_col)


def _match_windows(texts: DataFrame, rules: PassageRules, store: Store) -> DataFrame:
    """Return all but the earliest compact window per min-hash, with the earliest as ``source``.

    To limit skew, when a min-hash is a hot key in a batch, only the batch's earliest window for it
    is shuffled by min-hash. The rest are partitioned by document and get their source from a lookup
    join.
    """
    n_words = (texts.agg(F.sum(length("text"))).first()[0] or 0) // _TYPICAL_WORD_BYTES
    n_windows = 2 * rules.n_hashes * n_words // (rules.min_shingles + 1)
    n_buckets = choose_bucket_count(n_windows)
    scanned = texts.select("doc_id", "text")
    if (repartitioned := repartition_small_scan(scanned)) is not scanned:
        # A retried task must see the same batches. Scan order is deterministic; shuffle order is not.
        scanned = repartitioned.sortWithinPartitions("doc_id")
    build_windows = partial(_window_batches, rules=rules, n_buckets=n_buckets)
    windows = scanned.mapInArrow(build_windows, PACKED_RECORDS_SCHEMA)
    matches = store(
        windows.groupBy("bucket").applyInArrow(_match_to_earliest, _MATCHES_SCHEMA)
    )

    is_hot = col("crowded")
    is_deferred = col("follows")
    is_later = struct("doc_id", "start", "end") != col("source")
    hot_sources = (
        matches.where(is_hot & ~is_deferred).select("min_hash", "source").distinct()
    )
    deferred = matches.where(is_deferred).drop("source")
    deferred = join_lookup_table(
        deferred, hot_sources, ["min_hash"], _ENTRY_BYTES, SMALL_BYTES, store
    )
    hot_matches = (
        matches.where(is_hot & ~is_deferred).unionByName(deferred).where(is_later)
    )
    hot_matches = store(hot_matches.drop("crowded", "follows").distinct())
    return matches.where(~is_hot).drop("crowded", "follows").unionByName(hot_matches)


def _window_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sliced = slice_batches([batch], "text", _SLICE_BYTES)
        parts = [part for texts in sliced for part in _compute_windows(texts, rules)]
        doc_ids, starts, ends, min_hashes = map(np.concatenate, zip(*parts))
        _, group, sizes = np.unique(min_hashes, return_inverse=True, return_counts=True)
        is_hot = sizes[group] >= _HOT_KEY_THRESHOLD
        hot_idx = np.flatnonzero(is_hot)
        hot_idx = hot_idx[
            np.lexsort(
                (ends[hot_idx], starts[hot_idx], doc_ids[hot_idx], group[hot_idx])
            )
        ]
        is_deferred = np.zeros_like(is_hot)
        is_deferred[hot_idx[1:]] = group[hot_idx[1:]] == group[hot_idx[:-1]]
        windows = np.rec.fromarrays(
            [doc_ids, starts, ends, min_hashes, is_hot, is_deferred], _WINDOW_DTYPE
        )
        yield pack_records(
            windows, np.where(is_deferred, doc_ids, min_hashes), n_buckets
        )


def _match_to_earliest(bucket: pa.Table) -> pa.Table:
    """Return hot-key and non-earliest windows, each with the earliest window of its min-hash.

    If a min-hash is hot in any batch, all of its windows are flagged. For other min-hashes, every
    window is in this bucket, so duplicates caused by duplicate input rows are dropped here.
    """
    windows = unpack_records(bucket, _WINDOW_DTYPE)
    _, group, sizes = np.unique(
        windows["min_hash"], return_inverse=True, return_counts=True
    )
    windows["crowded"] = np.bincount(group, windows["crowded"])[group] > 0
    windows = windows.compress((sizes[group] > 1) | windows["crowded"])
    location_cols = [name for name, _ in _LOCATION_FIELDS]
    windows = windows.take(
        np.lexsort([windows[name] for name in (*location_cols[::-1], "min_hash")])
    )
    is_earliest = passages.first_occurrence_mask(windows["min_hash"])
    keep_mask = (
        passages.first_occurrence_mask(windows) & ~is_earliest | windows["crowded"]
    )
    sources = windows.compress(is_earliest).take(is_earliest.cumsum()[keep_mask] - 1)
    source = pa.StructArray.from_arrays(
        [sources[name].copy() for name in location_cols], location_cols
    )
    return pa.table(
        {name: windows[name][keep_mask] for name in _WINDOW_DTYPE.names}
        | {"source": source}
    )


def _compute_windows(
    texts: pa.RecordBatch, rules: PassageRules
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the windows' document ids, starts, ends and min-hashes for each hash function."""
    words, bounds = passages.hash_texts(texts["text"].to_pylist())
    doc_starts = bounds[:-1]
    doc_ends = bounds[1:] - rules.shingle_words + 1
    shingles = passages.rolling_hashes(words, rules.shingle_words)
    for hash_idx in range(rules.n_hashes):
        hashes = passages.permute(shingles, hash_idx)
        min_hashes, starts, ends = passages.compact_windows(
            hashes, doc_starts, doc_ends, rules.min_shingles
        )
        rows = np.searchsorted(bounds, starts, side="right") - 1
        starts, ends = (
            (offsets - doc_starts[rows]).astype(np.int32) for offsets in (starts, ends)
        )
        yield texts["doc_id"].to_numpy()[rows], starts, ends, min_hashes.view(np.int64)


def _to_boundary_events(windows: DataFrame) -> DataFrame:
    """Emit two events per window: ``step`` 1 at its start ``position`` and -1 at its end."""
    events = [
        struct(col(boundary).alias("position"), lit(step).alias("step"))
        for boundary, step in (("start", 1), ("end", -1))
    ]
    return windows.repartition("doc_id").select("*", inline(array(*events)))


def _join_intervals(matches: DataFrame, rules: PassageRules) -> DataFrame:
    """Return candidate intervals of run starts: ``doc_id``, ``start``, ``end`` and ``source``.

    Windows from the same hash function do not overlap, so the number of matched windows covering a
    run is the number of hashes that agree. An interval with a source has enough hashes matching
    that document. An interval with a null source is *ambiguous*: so many of its hashes match
    earlier windows, in any document, that too few remain for a later duplicate to match it.
    """
    events = _to_boundary_events(matches)
    position = col("position")
    depth = col("depth")

    by_source = Window.partitionBy("doc_id", "source_id").orderBy("position", "step")
    cumulative = by_source.rowsBetween(Window.unboundedPreceding, 0)
    after_gap = position - lag(position).over(by_source) > rules.min_words
    starts_interval = (col("step") == 1) & (depth == 1) & after_gap
    source_span = F.min("source.start").alias("start"), F.max("source.end").alias("end")
    matched = (
        events.withColumn("source_id", col("source.doc_id"))
        .where(col("source_id") != col("doc_id"))
        .withColumn("depth", F.sum("step").over(cumulative))
        .withColumn("opens", starts_interval)
        .withColumn("stretch", count_if("opens").over(cumulative))
        .groupBy("doc_id", "source_id", "stretch")
        .agg(
            F.min(position).alias("start"),
            F.max(position).alias("end"),
            struct(col("source_id").alias("doc_id"), *source_span).alias("source"),
            F.max(depth).alias("depth"),
        )
        .where(depth >= rules.min_agreeing)
        .select("doc_id", "start", "end", "source")
    )

    by_document = Window.partitionBy("doc_id").orderBy("position", "step")
    cumulative = by_document.rowsBetween(Window.unboundedPreceding, 0)
    segment = span(position, lead(position).over(by_document))
    ambiguous = (
        events.select(
            "doc_id",
            F.sum("step").over(cumulative).alias("depth"),
            segment.alias("piece"),
        )
        .where(depth > rules.n_hashes - rules.min_agreeing)
        .groupBy("doc_id")
        .agg(merge_spans(collect_list("piece")).alias("pieces"))
        .select("doc_id", inline("pieces"))
    )
    return matched.unionByName(ambiguous, allowMissingColumns=True)


def _find_shared_intervals(matches: DataFrame, rules: PassageRules) -> DataFrame:
    """Find the intervals of run starts where enough min-hashes also occur elsewhere.

    Returns one row per document, with the intervals flattened into ``bounds`` as start/end pairs.
    """
    earliest = matches.select("min_hash", "source.*").distinct()
    events = _to_boundary_events(matches.drop("source").unionByName(earliest))
    position = col("position")
    depth = col("depth")
    by_document = Window.partitionBy("doc_id").orderBy("position", "step")
    cumulative = by_document.rowsBetween(Window.unboundedPreceding, 0)
    after_gap = position - lag(position).over(by_document) > rules.min_words
    return (
        events.withColumn("depth", F.sum("step").over(cumulative))
        .withColumn("opens", (col("step") == 1) & (depth == 1) & after_gap)
        .withColumn("stretch", count_if("opens").over(cumulative))
        .groupBy("doc_id", "stretch")
        .agg(
            array(F.min(position), F.max(position)).alias("runs"),
            F.max(depth).alias("depth"),
        )
        .where(depth >= rules.min_agreeing)
        .groupBy("doc_id")
        .agg(flatten(collect_list("runs")).alias("bounds"))
    )


def _extract_excerpts(hashed: DataFrame, rules: PassageRules) -> DataFrame:
    """Extract the word hashes within each document's ``bounds``, without a shuffle."""
    bounds, idx = col("bounds"), col("at")
    start_indices = explode(sequence(lit(0), size(bounds) - 2, lit(2))).alias("at")
    intervals = hashed.where(bounds.isNotNull()).select("*", start_indices)
    words = _slice_run_words(bounds[idx], bounds[idx + 1], rules)
    n_words = (length("words") / passages.WORD_HASH.itemsize).cast("long")
    return intervals.select(
        "key",
        n_words.alias("n_words"),
        bounds[idx].alias("offset"),
        words.alias("words"),
    )


def _slice_run_words(start: Column, end: Column, rules: PassageRules) -> Column:
    itemsize = passages.WORD_HASH.itemsize
    return substring(
        "words", itemsize * start + 1, itemsize * (end - start + rules.min_words - 1)
    )


def _hash_candidate_documents(
    texts: DataFrame, intervals: DataFrame, shared: DataFrame, store: Store
) -> DataFrame:
    """Hash the words of every document that contains an interval or is the source of one.

    The result includes the ``bounds`` of the shared intervals. Both joins use ``doc_id`` as the
    join key, so the texts are shuffled at most once, however large the joins are.
    """
    roles = [
        struct(col(column).alias("doc_id"), lit(is_source).alias("is_source"))
        for column, is_source in (("doc_id", False), ("source.doc_id", True))
    ]
    n_salts = ceil(count_if("is_source") / _STRETCHES_PER_SALT).alias("n_salts")
    candidates = store(
        intervals.select(inline(array(*roles)))
        .where(col("doc_id").isNotNull())
        .unionByName(shared.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(n_salts, F.max(~col("is_source")).alias("is_target"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates, KEY_BYTES, SMALL_BYTES), "doc_id"
    )
    shared = broadcast_if_small(shared, KEY_BYTES + 4 * size("bounds"), SMALL_BYTES)
    return candidate_texts.join(shared, "doc_id", "left").mapInArrow(
        _hash_batches, _HASHED_DOCS_SCHEMA
    )


def _verify_intervals(
    hashed: DataFrame, intervals: DataFrame, rules: PassageRules, store: Store
) -> DataFrame:
    """Join each document's word hashes to its intervals and source passages, then verify them."""
    with_passages = _attach_source_passages(intervals, hashed, rules, store)
    ambiguous = intervals.where(col("source").isNull()).drop("source")
    per_document = (
        with_passages.unionByName(ambiguous, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_list(struct("start", "end", "source_id", "passage")).alias(
                "stretches"
            )
        )
    )
    targets = hashed.where("is_target").join(per_document, "doc_id")
    output_schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    verify = partial(
        _verify_batches, rules=rules, schema=to_arrow_schema(output_schema)
    )
    return targets.select("key", "words", "stretches").mapInArrow(verify, output_schema)


def _attach_source_passages(
    intervals: DataFrame, hashed: DataFrame, rules: PassageRules, store: Store
) -> DataFrame:
    """Add the source ``passage`` to each interval. Hot sources are replicated for a salted join."""
    source_id = col("doc_id").alias("source_id")
    n_salts = col("n_salts")
    salts = explode(sequence(lit(0), n_salts - 1)).alias("salt")
    sources = hashed.where(n_salts > 0).select(source_id, "words", salts)
    hot_sources = hashed.where(n_salts > 1).select(source_id, n_salts).distinct()
    matched = intervals.where(col("source").isNotNull())
    matched = matched.withColumn("source_id", col("source.doc_id"))
    salted = join_lookup_table(
        matched, hot_sources, ["source_id"], _ENTRY_BYTES, SMALL_BYTES, store
    ).withColumn("salt", pmod(xxhash64("doc_id"), coalesce(n_salts, lit(1))))
    passage = _slice_run_words(col("source.start"), col("source.end"), rules)
    joined = salted.join(sources, ["source_id", "salt"])
    return joined.select(
        "doc_id", "start", "end", "source_id", passage.alias("passage")
    )


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = to_binary_array(*passages.hash_texts(batch["text"].to_pylist()))
        yield batch.drop_columns("text").append_column("words", words)


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "words"):
        findings = [
            _verify_document(**document, rules=rules) for document in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(findings, schema)


def _verify_document(
    key: dict, words: bytes, stretches: list[dict], rules: PassageRules
) -> dict:
    """Return a document's verified cuts and digests of ambiguous runs with no exact source match."""
    word_hashes = np.frombuffer(words, passages.WORD_HASH)
    is_ambiguous, has_exact_match = np.zeros(
        (2, max(len(word_hashes) - rules.min_words + 1, 0)), bool
    )
    cuts = []
    for interval in stretches:
        start, end, source_id = (
            interval["start"],
            interval["end"],
            interval["source_id"],
        )
        if source_id is None:
            is_ambiguous[start:end] = True
            continue
        source_words = np.frombuffer(interval["passage"], passages.WORD_HASH)
        target_words = word_hashes[start : end + rules.min_words - 1]
        if len(target_words) >= rules.min_words and np.array_equal(
            target_words, source_words
        ):
            cuts.append((start, start + len(target_words), source_id))
            has_exact_match[start:end] = True
            continue
        target, source = (
            passages.rolling_hashes(x, rules.shingle_words)
            for x in (target_words, source_words)
        )
        similar_runs = [
            *passages.find_similar_runs(
                target, source, rules.min_shingles, rules.min_similarity
            )
        ]
        if similar_runs:
            trailing_words = rules.shingle_words - 1
            cuts += [
                (start + low, start + high + trailing_words, source_id)
                for low, high in similar_runs
            ]
            target_runs = passages.rolling_hashes(target_words, rules.min_words)
            source_runs = np.sort(
                passages.rolling_hashes(source_words, rules.min_words)
            )
            has_exact_match[start:end] |= passages.isin_sorted(target_runs, source_runs)

    starts = np.flatnonzero(is_ambiguous & ~has_exact_match).tolist()
    itemsize = word_hashes.itemsize
    digests = (
        xxh3_128_digest(words[itemsize * pos : itemsize * (pos + rules.min_words)])
        for pos in starts
    )
    unresolved = [*zip(starts, digests)]
    return {
        "key": key,
        "cuts": cuts,
        "unsettled": unresolved,
        "n_words": len(word_hashes),
    }


def _collect_cuts(findings: DataFrame, rules: PassageRules, store: Store) -> DataFrame:
    """Combine verified cuts and digest matches to earlier documents into ``cuts`` per ``key``."""
    runs = findings.select("key", "n_words", inline("unsettled"))
    earliest = (
        runs.groupBy("digest")
        .agg(
            F.min("key.doc_id").alias("source_id"), F.max("key.doc_id").alias("last_id")
        )
        .where(col("source_id") < col("last_id"))
        .drop("last_id")
    )
    exact_matches = (
        join_lookup_table(runs, earliest, ["digest"], _ENTRY_BYTES, SMALL_BYTES, store)
        .where(col("source_id") < col("key.doc_id"))
        .withColumn("end", col("start") + rules.min_words)
    )
    verified = findings.select("key", "n_words", inline("cuts"))
    return _group_cuts_by_document(verified.unionByName(exact_matches.drop("digest")))


def _group_cuts_by_document(duplicate_spans: DataFrame) -> DataFrame:
    cuts = struct(
        merge_spans(collect_set(span(col("start"), col("end")))).alias("spans"),
        sort_array(collect_set("source_id")).alias("source_ids"),
        F.max("n_words").alias("n_words"),
    )
    return duplicate_spans.groupBy("key").agg(cuts.alias("cuts"))


def _merge_cuts(cuts: DataFrame) -> DataFrame:
    spans, ids = (
        flatten(collect_list(f"cuts.{name}")) for name in ("spans", "source_ids")
    )
    merged = struct(
        merge_spans(spans).alias("spans"),
        sort_array(array_distinct(ids)).alias("source_ids"),
        F.max("cuts.n_words").alias("n_words"),
    )
    return cuts.groupBy("key").agg(merged.alias("cuts"))


def _remaining_text(cuts: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(cuts["spans"]["end"], 0)
        ends = array_append(cuts["spans"]["start"], size(words))
        parts = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(parts), "")

    words_with_whitespace = regexp_extract_all("text", lit(r"\s*\S+\s*"), 0)
    return (
        when(cuts.isNull(), col("text"))
        .when(total_span_length(cuts["spans"]) == cuts["n_words"], "")
        .otherwise(evaluate_once(words_with_whitespace, join_remaining_words))
    )
