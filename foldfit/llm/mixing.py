"""Mix sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a hierarchy such as domain, language, source. Each node
splits its budget among its children by weight. A child's shortfall is redistributed to its
siblings, and moves up a level only when they are all at capacity. Each leaf then samples full
epochs of its documents, each in a seeded order, and cuts off the last epoch at its budget.

The cutoff is found with a two-level cumulative sum, first over about sqrt(n) slices of the sort
order and then within the slice containing it, so a large source is never processed by a single
task. A document's sample count depends only on its own shuffle hash and its leaf's cutoff, so only
the cutoffs are joined to the documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

from foldfit.llm.expressions import as_column
from foldfit.llm.joins import document_key, unique_column_name, join_group_lookup
from foldfit.sources.folders import Store, materialize, scratch_tables


@dataclass(frozen=True)
class MixLevel:
    """One hierarchy level: the column that assigns documents to nodes, and their sibling weights.

    Null is a valid node name and gets the default weight. A weight of 0 excludes the node.
    """

    node: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            weight >= 0 for weight in (self.default_weight, *self.weights.values())
        ):
            raise ValueError("weights cannot be negative")

    def weight_of(self, node_name: Column) -> Column:
        entries = (
            (lit(name), lit(float(weight))) for name, weight in self.weights.items()
        )
        weight_map = create_map(*chain(*entries)).cast("map<string, double>")
        return coalesce(
            try_element_at(weight_map, node_name), lit(float(self.default_weight))
        )


@dataclass(frozen=True)
class MixConfig:
    """The mixing hierarchy, token budget (the corpus size by default) and epoch limit.

    ``tokens`` is a document's token count. It defaults to the word count, split on ASCII whitespace.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0
    tokens: Column | str | None = None

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a mix needs a level, an epoch, and a budget that is not negative"
            )


def mix_sources(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``path``, ``n_tokens``, ``epoch`` and ``draw`` for each document sample.

    ``path`` identifies the leaf, and ``draw`` is the hash that orders documents within an epoch. A
    leaf exceeds its budget by less than the size of its last document. If the corpus cannot fill
    the budget, every document with a positive weight is sampled ``max_epochs`` times.

    Tokens are counted over the full text. Documents with no tokens, such as null or empty ones, are
    never sampled. Rows are deduplicated, and null ids are valid. Ties on ``draw`` are broken by id,
    so the result depends on the seed but not on partitioning.
    """
    sizes_df = materialize(_compute_document_sizes(docs_df, config))
    key = col("key")
    with scratch_tables(docs_df.sparkSession) as store:
        joined_df, cutoff = join_group_lookup(
            sizes_df, col("path"), _compute_cutoffs(sizes_df, config, store)
        )
    samples_df = joined_df.withColumn("epoch", _explode_epochs(config, key, cutoff))
    shuffle_hash = _shuffle_hash(config, col("epoch"), key).alias("draw")
    return samples_df.select("key.doc_id", "path", "n_tokens", "epoch", shuffle_hash)


def mix_documents(
    docs_df: DataFrame, config: MixConfig, epoch_column: str = "epoch"
) -> DataFrame:
    """Return the full row for each ``mix_sources`` sample, adding or replacing ``epoch_column``.

    The input is scanned twice and should be materialized. Document text is shuffled only for
    deduplication, or for rows in small leaves when there are too many leaves to broadcast.
    """
    has_words = col("text").cast("string").rlike(r"\S")
    eligible_df = docs_df.where(
        has_words if config.tokens is None else _token_count(config) > 0
    )
    with scratch_tables(docs_df.sparkSession) as store:
        sizes_df = store(_compute_document_sizes(docs_df, config))
        if not sizes_df.where("is_repeated").isEmpty():
            key_col = unique_column_name(docs_df, "key")
            eligible_df = (
                eligible_df.withColumn(key_col, _sampling_key(config))
                .dropDuplicates([key_col])
                .drop(key_col)
            )
        joined_df, cutoff = join_group_lookup(
            eligible_df, _leaf_path(config), _compute_cutoffs(sizes_df, config, store)
        )
    return joined_df.withColumn(
        epoch_column, _explode_epochs(config, _sampling_key(config), cutoff)
    ).drop(cutoff)


def allocate_leaf_budgets(
    leaves_df: DataFrame, config: MixConfig, total_tokens: int
) -> DataFrame:
    """Allocate a ``budget`` to each leaf ``path`` with positive weights and ``leaf_tokens``."""
    path = col("path")
    weights = [
        level.weight_of(get(path, depth)) for depth, level in enumerate(config.levels)
    ]
    eligible_df = leaves_df.where(
        (array_min(array(*weights)) > 0) & (col("leaf_tokens") > 0)
    )
    capacity = (F.sum("leaf_tokens") * config.max_epochs).alias("capacity")
    budgets_df = None
    for depth, weight in enumerate(weights):
        nodes_df = eligible_df.groupBy(F.slice(path, 1, depth + 1).alias("path")).agg(
            capacity
        )
        nodes_df = nodes_df.withColumns(
            {"parent": F.slice(path, 1, depth), "weight": weight}
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("available", lit(total_tokens))
        else:
            nodes_df = nodes_df.join(budgets_df.toDF("parent", "available"), "parent")
        budgets_df = _allocate_sibling_budgets(nodes_df)
    return budgets_df


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Allocate min(capacity, rate * weight) per node, at the rate that exhausts the parent's budget.

    This is weighted water-filling: siblings saturate in order of capacity / weight. Each node gives
    a candidate rate assuming only the preceding siblings are saturated; the true rate is the largest.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_rate = col("capacity") / col("weight")
    preceding_window = sibling_window.orderBy(saturation_rate, "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_window = preceding_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_window = cumulative_window.orderBy(saturation_rate.desc(), desc("path"))

    def sum_preceding(column: str) -> Column:
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    rate = (col("available") - sum_preceding("capacity")) / F.sum("weight").over(
        remaining_window
    )
    share = least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    # Round the cumulative sum rather than each share to preserve the parent's total.
    budget = F.round(F.sum("share").over(cumulative_window)) - F.round(
        sum_preceding("share")
    )
    shares_df = nodes_df.withColumn("rate", rate).withColumn("share", share)
    return shares_df.select("path", budget.cast("long").alias("budget"))


def _compute_document_sizes(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``key``, ``path``, ``n_tokens`` and ``is_repeated`` for each document with tokens."""
    return (
        docs_df.select(
            _sampling_key(config).alias("key"),
            _leaf_path(config).alias("path"),
            _token_count(config).alias("n"),
        )
        .groupBy("key", "path")
        .agg(F.max("n").alias("n_tokens"), (count("*") > 1).alias("is_repeated"))
        .where(col("n_tokens") > 0)
    )


def _compute_last_epochs(
    sizes_df: DataFrame, config: MixConfig, store: Store
) -> DataFrame:
    """Return each budgeted leaf's ``last_epoch`` and the token budget remaining for it (``left``)."""
    n_slices = ceil(sqrt(count("*"))).alias("n_slices")
    leaves_df = store(
        sizes_df.groupBy("path").agg(F.sum("n_tokens").alias("leaf_tokens"), n_slices)
    )
    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = leaves_df.agg(F.sum("leaf_tokens")).first()[0] or 0
    budgeted_df = leaves_df.join(
        allocate_leaf_budgets(leaves_df, config, total_tokens), "path"
    ).where(col("budget") > 0)
    last_epoch = expr("(budget - 1) div leaf_tokens").cast("int")
    remaining_tokens = col("budget") - last_epoch * col("leaf_tokens")
    return budgeted_df.select(
        "path",
        "n_slices",
        last_epoch.alias("last_epoch"),
        remaining_tokens.alias("left"),
    )


def _compute_cutoffs(sizes_df: DataFrame, config: MixConfig, store: Store) -> DataFrame:
    """Return each leaf's ``last_epoch`` and the sort key of its final sample (``last_place``)."""
    joined_df, epoch_plan = join_group_lookup(
        sizes_df, col("path"), _compute_last_epochs(sizes_df, config, store), store
    )
    shuffle_hash = _shuffle_hash(config, epoch_plan["last_epoch"], col("key"))
    hashed_df = joined_df.where(epoch_plan.isNotNull()).select(
        "path",
        "n_tokens",
        epoch_plan["last_epoch"].alias("last_epoch"),
        epoch_plan["left"].alias("left"),
        _sort_key(shuffle_hash, col("key")).alias("place"),
        floor(shuffle_hash / 2.0**64 * epoch_plan["n_slices"]).alias("slice"),
    )
    slices_df = hashed_df.groupBy("path", "left", "slice").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_slices_df = store(
        _find_budget_cutoff_rows(slices_df, "slice").select("path", "slice", "left")
    )
    cutoffs_df = _find_budget_cutoff_rows(
        hashed_df.drop("left").join(cutoff_slices_df, ["path", "slice"]), "place"
    )
    return cutoffs_df.select("path", "last_epoch", col("place").alias("last_place"))


def _find_budget_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row that exhausts each leaf's budget, with ``left`` set to what remains for it."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_tokens = col("left")
    consumed_tokens = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    return df.withColumn("left", remaining_tokens - consumed_tokens).where(
        remaining_tokens.between(1, col("n_tokens"))
    )


def _token_count(config: MixConfig) -> Column:
    word_count = regexp_count(col("text").cast("string"), lit(r"\S+"))
    return (word_count if config.tokens is None else as_column(config.tokens)).cast(
        "long"
    )


def _leaf_path(config: MixConfig) -> Column:
    return array(*(as_column(level.node).cast("string") for level in config.levels))


def _sampling_key(config: MixConfig) -> Column:
    return document_key(col("text").cast("string"), to_json(_leaf_path(config)))


def _shuffle_hash(config: MixConfig, epoch: Column, key: Column) -> Column:
    return xxhash64(lit(config.seed), epoch, key)


def _sort_key(shuffle_hash: Column, key: Column) -> Column:
    return struct(shuffle_hash.alias("draw"), key.alias("key"))


def _explode_epochs(config: MixConfig, key: Column, cutoff: Column) -> Column:
    """Generate one row per epoch that samples the document, or none if its leaf has no cutoff."""
    is_within_cutoff = (
        _sort_key(_shuffle_hash(config, cutoff["last_epoch"], key), key)
        <= cutoff["last_place"]
    )
    n_epochs = cutoff["last_epoch"] + is_within_cutoff.cast("int")
    return explode(F.slice(sequence(lit(0), cutoff["last_epoch"]), 1, n_epochs))
