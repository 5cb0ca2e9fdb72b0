"""Find near-duplicate passages whose source is not the first document with their min-hashes.

Both sides of such a match lie in *excerpts*: ranges whose min-hashes occur more than once. Each
excerpt that may still have words to remove selects *probes*: rare shingles, at least one of which
must occur in any source of a further cut. The excerpt is then verified against earlier excerpts
that contain its probes, in rounds of increasing size, until no removable words or candidates
remain. A common line therefore triggers no comparisons, and a large cluster of duplicates needs
only a few per member.

Candidate sources with the same probes are grouped into *blocks*. An excerpt is shuffled once per
block rather than once per source. Within a block, a bound (``run_bounds``) prunes in one step all
sources that cannot produce a further cut.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    floor,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldfit.llm import passages
from foldfit.llm.batches import slice_batches
from foldfit.llm.bundles import (
    PACKED_RECORDS_SCHEMA,
    assign_buckets,
    pack_records,
    choose_bucket_count,
    unpack_records,
)
from foldfit.llm.expressions import create_literal_table, merge_spans, span
from foldfit.llm.joins import KEY_BYTES, KEY_TYPE, SMALL_BYTES
from foldfit.llm.passages import PassageRules
from foldfit.llm.run_bounds import (
    SourcePassages,
    TargetPassage,
    ranges,
    covers_remaining_word,
)
from foldfit.llm.sieves import might_contain, build_bloom_filter
from foldfit.operators.lookup import broadcast_if_small, join_lookup_table
from foldfit.sources.folders import Store, scratch_tables
from foldfit.sources.tables import to_record_batch

_GROWTH = 16
_SLICE_BYTES = 256 * 1024
_COUNT_SLICE_BYTES = 2 * 1024 * 1024
_BLOCK_WORDS = 256 * 1024
_CUTS_PER_BATCH = 4096
_PROBES_TYPE = "array<struct<shingle: long, n: long>>"
_WORD_BYTES = passages.WORD_HASH.itemsize
_CUTS_SCHEMA = (
    f"excerpt long, key {KEY_TYPE}, n_words long, start int, end int, source_id long"
)
# A shingle, the smallest doc_id containing it, and the number of excerpts containing it.
_SHINGLE_COUNT_DTYPE = np.dtype([("shingle", "<i8"), ("doc_id", "<i8"), ("n", "<i8")])


def excerpts_with_cuts(excerpts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Deduplicate excerpts and add an id and the ``spans`` already cut for their ``key``.

    Each excerpt has its document's ``key`` and ``n_words``, and its hashed ``words`` starting at
    word ``offset``.
    """
    return (
        excerpts.join(cuts, "key", "left")
        .dropDuplicates(["key", "offset"])
        .withColumns(
            {"excerpt": xxhash64("key", "offset"), "doc_id": col("key.doc_id")}
        )
        .withColumn("spans", coalesce("spans", array()))
    )


def further_cuts(excerpts: DataFrame, rules: PassageRules, store: Store) -> DataFrame:
    """Find passages duplicated across excerpts that their ``spans`` do not already cover.

    ``excerpts`` is the materialized output of ``excerpts_with_cuts``. Each returned cut has
    ``key``, ``n_words``, ``start``, ``end`` and ``source_id``.
    """
    with scratch_tables(excerpts.sparkSession) as temp_store:
        targets = _find_previously_seen_shingles(excerpts, rules, temp_store)
        targets = targets.withColumn("probes", lit(None).cast(_PROBES_TYPE))
        targets = store(_with_probes(targets, rules))
    sources = _assign_blocks(
        _find_candidate_sources(targets, excerpts, rules, store), store
    )

    cut_dfs = [create_literal_table(excerpts.sparkSession, [], _CUTS_SCHEMA)]
    rank_end = 0
    while not targets.isEmpty():
        rank_start = rank_end
        rank_end = max(rank_end, 1) * _GROWTH
        cut_dfs.append(
            store(
                _verify_blocks(
                    targets, _select_rank_range(sources, rank_start, rank_end), rules
                )
            )
        )
        pending = targets.where(array_max("probes.n") > rank_end)
        targets = store(_with_probes(_with_spans(pending, cut_dfs[-1]), rules))
    return reduce(DataFrame.unionByName, cut_dfs).drop("excerpt")


def _drop_fully_removed(excerpts: DataFrame) -> DataFrame:
    start = col("offset")
    end = start + length("words") / _WORD_BYTES
    return excerpts.where(
        ~exists("spans", lambda cut: (cut.start <= start) & (cut.end >= end))
    )


def _hash_shingles(words: bytes, rules: PassageRules) -> np.ndarray:
    return passages.rolling_hashes(
        np.frombuffer(words, passages.WORD_HASH), rules.shingle_words
    )


def _as_uint64(shingles: list[int] | np.ndarray) -> np.ndarray:
    return np.asarray(shingles, np.int64).view(np.uint64)


def _distinct_shingles(
    excerpts: DataFrame, rules: PassageRules, sieve: Broadcast
) -> DataFrame:
    """Return each excerpt's distinct shingles that pass the Bloom filter ``sieve``."""
    return excerpts.select("excerpt", "doc_id", "words").mapInArrow(
        partial(_shingle_batches, rules=rules, sieve=sieve),
        "excerpt long, doc_id long, shingle long",
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, sieve: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "words", _SLICE_BYTES):
        row_shingles = [
            passages.distinct(_hash_shingles(words, rules))
            for words in batch["words"].to_pylist()
        ]
        rows = np.repeat(np.arange(len(batch)), [*map(len, row_shingles)])
        shingles = np.concatenate(row_shingles).view(np.int64)
        if sieve is not None:
            mask = might_contain(shingles, sieve.value)
            rows, shingles = rows[mask], shingles[mask]
        yield batch.drop_columns("words").take(rows).append_column(
            "shingle", pa.array(shingles)
        )


def _find_previously_seen_shingles(
    excerpts: DataFrame, rules: PassageRules, store: Store
) -> DataFrame:
    """Return excerpts that may be cut, with positions and counts of shingles seen in smaller ids.

    Each document is cogrouped with the shingles that first occur in it. That rules out most
    excerpts, so only the rest need a count lookup. Shingles whose sources all fit in the first
    round get that round's size as their count.
    """
    n_words = (excerpts.agg(F.sum(length("words"))).first()[0] or 0) // _WORD_BYTES
    n_buckets = choose_bucket_count(n_words)
    seen = col("seen")
    shingle_counts = store(_count_shingles(excerpts, rules, n_buckets))
    documents = _drop_fully_removed(excerpts).withColumn(
        "bucket", assign_buckets(col("doc_id"), n_buckets)
    )
    position_fields = StructType.fromDDL("at array<int>, shingle array<long>")
    schema = StructType([*excerpts.schema, *position_fields]).toNullable()

    def find_seen(bucket_excerpts: pa.Table, packed_counts: pa.Table) -> pa.Table:
        return _find_seen_in_bucket(
            bucket_excerpts, packed_counts, rules, to_arrow_schema(schema)
        )

    cogrouped = documents.groupBy("bucket").cogroup(shingle_counts.groupBy("bucket"))
    targets = store(cogrouped.applyInArrow(find_seen, schema))
    seen_shingles = targets.select("excerpt", inline(arrays_zip("at", "shingle")))
    frequent = shingle_counts.mapInArrow(
        partial(_filter_frequent_batches, above=_GROWTH), "shingle long, n long"
    )
    seen_counts = (
        join_lookup_table(
            seen_shingles, frequent, ["shingle"], KEY_BYTES, SMALL_BYTES, store
        )
        .fillna(_GROWTH, "n")
        .groupBy("excerpt")
        .agg(collect_list(struct("at", "n")).alias("seen"))
        .select("excerpt", seen["at"].alias("seen"), seen["n"].alias("counts"))
    )
    return targets.drop("at", "shingle").join(seen_counts, "excerpt")


def _count_shingles(
    excerpts: DataFrame, rules: PassageRules, n_buckets: int
) -> DataFrame:
    """Pack one ``_SHINGLE_COUNT_DTYPE`` record per shingle, bucketed by its smallest ``doc_id``."""

    def merge_counts(bucket: pa.Table) -> pa.Table:
        partials = unpack_records(bucket, _SHINGLE_COUNT_DTYPE)
        counts = _merge_shingle_counts(
            partials["shingle"], partials["doc_id"], partials["n"]
        )
        return pa.table(pack_records(counts, counts["doc_id"], n_buckets))

    count_batches = partial(_count_shingle_batches, rules=rules, n_buckets=n_buckets)
    by_shingle = excerpts.select("doc_id", "words").mapInArrow(
        count_batches, PACKED_RECORDS_SCHEMA
    )
    return by_shingle.groupBy("bucket").applyInArrow(
        merge_counts, PACKED_RECORDS_SCHEMA
    )


def _count_shingle_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "words", _COUNT_SLICE_BYTES):
        shingle_table = pa.Table.from_batches(_shingle_batches([batch], rules, None))
        shingles = shingle_table["shingle"].to_numpy()
        ids = shingle_table["doc_id"].to_numpy()
        counts = _merge_shingle_counts(shingles, ids, np.ones_like(ids))
        yield pack_records(counts, counts["shingle"], n_buckets)


def _merge_shingle_counts(
    shingles: np.ndarray, ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    order = shingles.argsort()
    starts = np.flatnonzero(passages.first_occurrence_mask(shingles[order]))
    min_ids = np.minimum.reduceat(ids[order], starts)
    totals = np.add.reduceat(counts[order], starts)
    return np.rec.fromarrays(
        [shingles[order[starts]], min_ids, totals], _SHINGLE_COUNT_DTYPE
    )


def _filter_frequent_batches(
    batches: Iterator[pa.RecordBatch], above: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = unpack_records(batch, _SHINGLE_COUNT_DTYPE)
        is_frequent = counts["n"] > above
        yield pa.record_batch(
            {name: counts[name][is_frequent] for name in ("shingle", "n")}
        )


def _find_seen_in_bucket(
    excerpts: pa.Table, packed_counts: pa.Table, rules: PassageRules, schema: pa.Schema
) -> pa.Table:
    counts = unpack_records(packed_counts, _SHINGLE_COUNT_DTYPE)
    order = counts["doc_id"].argsort()
    ids = counts["doc_id"][order]
    new_shingles = _as_uint64(counts["shingle"][order])
    results = []
    rows = excerpts.drop_columns("bucket").sort_by("doc_id").to_pylist()
    for doc_id, doc_excerpts in groupby(rows, itemgetter("doc_id")):
        low, high = (ids.searchsorted(doc_id, side) for side in ("left", "right"))
        results += _find_seen_in_document(
            doc_excerpts, np.sort(new_shingles[low:high]), rules
        )
    return pa.table(to_record_batch(results, schema))


def _find_seen_in_document(
    excerpts: Iterator[dict], new_shingles: np.ndarray, rules: PassageRules
) -> Iterator[tuple]:
    for excerpt in excerpts:
        shingles = _hash_shingles(excerpt["words"], rules)
        remaining = _remaining_word_mask(excerpt)
        seen = ~passages.isin_sorted(shingles, new_shingles)
        if not covers_remaining_word(seen, remaining, rules):
            continue
        if TargetPassage(shingles, remaining, rules).could_lose_words(seen):
            positions = np.unique(shingles, return_index=True)[1]
            positions = np.sort(positions[seen[positions]])
            yield *excerpt.values(), positions, shingles[positions].view(np.int64)


def _with_probes(targets: DataFrame, rules: PassageRules) -> DataFrame:
    """Keep targets that may still be cut, selecting new ``probes`` or pruning existing ones."""
    schema = targets.schema.toNullable()
    add_probes = partial(_probe_batches, rules=rules, schema=to_arrow_schema(schema))
    return targets.mapInArrow(add_probes, schema)


def _probe_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "words", _SLICE_BYTES):
        targets = batch.select(["words", "offset", "spans", "probes"]).to_pylist()
        probes = [
            _select_probes(
                target, seen.values.to_numpy(), counts.values.to_numpy(), rules
            )
            for target, seen, counts in zip(targets, batch["seen"], batch["counts"])
        ]
        column = pa.array(probes, schema.field("probes").type)
        with_probes = batch.set_column(
            schema.get_field_index("probes"), "probes", column
        )
        yield with_probes.filter([*map(bool, probes)]).cast(schema)


def _select_probes(
    target: dict,
    first_positions: np.ndarray,
    excerpt_counts: np.ndarray,
    rules: PassageRules,
) -> list[tuple[int, int]]:
    shingles = _hash_shingles(target["words"], rules)
    bounds = TargetPassage(shingles, _remaining_word_mask(target), rules)
    counts_by_shingle = np.zeros(len(shingles), np.int64)
    counts_by_shingle[bounds.which[first_positions]] = excerpt_counts
    counts, previous_probes = counts_by_shingle[bounds.which], target["probes"]
    if previous_probes is not None:
        previous_probes = _as_uint64([probe["shingle"] for probe in previous_probes])
    selected = bounds.necessary_shingles(counts, previous_probes)
    return sorted(
        {*zip(shingles[selected].view(np.int64).tolist(), counts[selected].tolist())}
    )


def _remaining_word_mask(target: dict) -> np.ndarray:
    remaining = np.ones(len(target["words"]) // _WORD_BYTES, bool)
    offset = target["offset"]
    for cut in target["spans"]:
        remaining[max(cut["start"] - offset, 0) : max(cut["end"] - offset, 0)] = False
    return remaining


def _hash_rank(n: str) -> Column:
    """Scale the excerpt hash to a rank below ``n``, so that all probes favour the same excerpts."""
    return floor(pmod("excerpt", lit(1 << 32)) / (1 << 32) * col(n)).alias("rank")


def _find_candidate_sources(
    targets: DataFrame, excerpts: DataFrame, rules: PassageRules, store: Store
) -> DataFrame:
    """Materialize the excerpts that contain probes of later targets.

    ``held`` lists those probes, and ``lead`` is the one used by the most targets. Few shingles are
    probes, so a Bloom filter drops most of the others before the join.
    """
    spark = excerpts.sparkSession
    probe_aggs = count("*").alias("n_asking"), F.max("doc_id").alias("last_id")
    probes = (
        targets.select("doc_id", inline("probes"))
        .groupBy("shingle", "n")
        .agg(*probe_aggs)
    )
    top_probe = array_max("held")["shingle"].alias("lead")
    with scratch_tables(spark) as temp_store:
        probes = temp_store(probes)
        bloom_filter = spark.sparkContext.broadcast(
            build_bloom_filter(probes, "shingle")
        )
        sources = store(
            _distinct_shingles(excerpts, rules, bloom_filter)
            .join(broadcast_if_small(probes, KEY_BYTES, SMALL_BYTES), "shingle")
            .where(col("doc_id") < col("last_id"))
            .groupBy("excerpt")
            .agg(
                collect_list(struct("n_asking", "shingle", _hash_rank("n"))).alias(
                    "held"
                )
            )
            .join(excerpts, "excerpt")
            .select("excerpt", "doc_id", "words", "held", top_probe)
        )
    bloom_filter.destroy()
    return sources


def _assign_blocks(sources: DataFrame, store: Store) -> DataFrame:
    """Split the sources of each ``lead`` into blocks of up to about ``_BLOCK_WORDS`` words."""
    n_blocks = ceil(F.sum(length("words")) / (_WORD_BYTES * _BLOCK_WORDS)).alias(
        "n_blocks"
    )
    large_groups = sources.groupBy("lead").agg(n_blocks).where(col("n_blocks") > 1)
    joined = join_lookup_table(
        sources, large_groups, ["lead"], KEY_BYTES, SMALL_BYTES, store
    ).fillna(1, "n_blocks")
    block = xxhash64("lead", _hash_rank("n_blocks")).alias("block")
    return joined.select(block, "doc_id", "words", "held")


def _select_rank_range(sources: DataFrame, start: int, end: int) -> DataFrame:
    """Keep sources ranked in ``[start, end)`` for any probe, and list those ``probes``."""
    in_range = F.filter("held", lambda probe: probe["rank"].between(start, end - 1))
    return (
        sources.withColumn("probes", in_range["shingle"])
        .where(size("probes") > 0)
        .drop("held")
    )


def _candidates(targets: DataFrame, sources: DataFrame) -> DataFrame:
    """Pair each ``excerpt`` with every ``block`` where an earlier source has one of its probes."""
    blocks = (
        sources.select("block", "doc_id", explode("probes").alias("shingle"))
        .groupBy("shingle", "block")
        .agg(F.min("doc_id").alias("source_id"))
    )
    probes = targets.select(
        "excerpt", "doc_id", explode("probes.shingle").alias("shingle")
    )
    matches = probes.join(blocks, "shingle").where(col("source_id") < col("doc_id"))
    return matches.select("excerpt", "block").distinct()


def _verify_blocks(
    targets: DataFrame, sources: DataFrame, rules: PassageRules
) -> DataFrame:
    """Verify targets against their candidate blocks and return the resulting cuts.

    Each block's sources are sorted before its targets, so a task only has to buffer the sources.
    """
    probes = col("probes.shingle").alias("probes")
    target_rows = targets.select(
        "excerpt", "doc_id", "key", "n_words", "offset", "words", "spans", probes
    )
    block_targets = target_rows.join(_candidates(targets, sources), "excerpt")
    rows = block_targets.unionByName(sources, allowMissingColumns=True)
    rows = rows.withColumn("is_target", col("excerpt").isNotNull())
    cuts_schema = StructType.fromDDL(_CUTS_SCHEMA)
    verify = partial(_verify_batches, rules=rules, schema=to_arrow_schema(cuts_schema))
    sorted_rows = rows.repartition("block").sortWithinPartitions("block", "is_target")
    return sorted_rows.mapInArrow(verify, cuts_schema)


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        row | {"probes": _as_uint64(probes.values.to_numpy()).copy()}
        for batch in slice_batches(batches, "words", _SLICE_BYTES)
        for row, probes in zip(
            batch.drop_columns("probes").to_pylist(), batch["probes"]
        )
    )
    cuts = _verify_sorted_rows(rows, rules)
    while chunk := [*islice(cuts, _CUTS_PER_BATCH)]:
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _verify_sorted_rows(rows: Iterator[dict], rules: PassageRules) -> Iterator[dict]:
    for (_, is_target), group in groupby(rows, itemgetter("block", "is_target")):
        if not is_target:
            sources = [*group]
            continue
        block = _SourceBlock(sources, rules)
        for target in group:
            yield from block.cuts(target)


class _SourceBlock:
    def __init__(self, sources: list[dict], rules: PassageRules):
        self.rules = rules
        self.ids = np.array([source["doc_id"] for source in sources])
        self.shingles = [_hash_shingles(source["words"], rules) for source in sources]
        self.bounds = SourcePassages(self.shingles)
        source_probes = [source["probes"] for source in sources]
        probes = np.concatenate(source_probes)
        source_indices = np.repeat(
            np.arange(len(source_probes)), [*map(len, source_probes)]
        )
        order = np.argsort(probes)
        self.probes = probes[order]
        self.owners = source_indices[order]

    def cuts(self, target: dict) -> Iterator[dict]:
        """Yield matches with earlier sources that share a probe, if they cover a remaining word."""
        rules, ids = self.rules, self.ids
        lows, highs = (
            self.probes.searchsorted(target["probes"], side)
            for side in ("left", "right")
        )
        has_probe = np.zeros(len(ids), bool)
        has_probe[self.owners[ranges(lows, highs - lows)]] = True
        candidates = np.flatnonzero(has_probe & (ids < target["doc_id"]))

        target_shingles = _hash_shingles(target["words"], rules)
        remaining = _remaining_word_mask(target)
        required_mask = (
            np.convolve(remaining, np.ones(rules.shingle_words), "valid") > 0
        )
        cut = {name: target[name] for name in ("excerpt", "key", "n_words")}
        start = target["offset"]
        end = target["offset"] + rules.shingle_words - 1
        for index in self.bounds.worth_comparing(
            TargetPassage(target_shingles, remaining, rules), candidates
        ):
            for low, high in passages.find_similar_runs(
                target_shingles,
                self.shingles[index],
                rules.min_shingles,
                rules.min_similarity,
                required_mask,
            ):
                yield cut | {
                    "start": start + low,
                    "end": end + high,
                    "source_id": ids[index],
                }


def _with_spans(targets: DataFrame, cuts: DataFrame) -> DataFrame:
    new_spans = collect_set(span(col("start"), col("end"))).alias("more")
    joined = targets.join(cuts.groupBy("excerpt").agg(new_spans), "excerpt", "left")
    spans = merge_spans(concat("spans", coalesce("more", array())))
    return joined.withColumn("spans", spans).drop("more")
