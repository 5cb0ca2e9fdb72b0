"""Pearson and exact Spearman correlations between many columns and a single label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from foldfit.functions.aggregates import has_multiple_values
from foldfit.functions.numeric import (
    count_finite,
    finite_or_null,
    is_finite,
    to_double_array,
)
from foldfit.operators.cells import reindex_by_column_name
from foldfit.operators.lookup import BROADCAST_BYTES, join_lookup_table
from foldfit.operators.ranks import centered_rank, with_ranks
from foldfit.sources.folders import Store, scratch_tables
from foldfit.sources.tables import materialize_locally


def compute_label_correlations(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n``, ``pearson`` and ``spearman`` per column, using rows with finite value and label.

    Only distinct values are sorted. The first scan counts the labels, which are then ranked. The
    second sums the label ranks for each distinct value of each column, so the ranks of those values
    never have to be joined back to the rows.
    """
    with scratch_tables(df.sparkSession) as store:
        return materialize_locally(
            _compute_correlations(df, columns, label, broadcast_bytes, store)
        )


def _compute_correlations(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    broadcast_bytes: int,
    store: Store,
) -> DataFrame:
    label_counts = store(
        df.groupBy(finite_or_null(label).alias("value"))
        .agg(count("*").alias("rows"), count_finite(columns).alias("counts"))
        .where(col("value").isNotNull())
    )
    n_labels, n_rows = label_counts.agg(count("*"), zeroifnull(F.sum("rows"))).first()
    # Missing values in a column shift the label ranks, so labels are ranked per column.
    per_column = label_counts.select(
        "value", posexplode("counts").alias("position", "n")
    )
    labels = _with_deviations(per_column, n_labels, store)
    # Each list has one entry per column.
    ranks_by_position = sort_array(collect_list(struct("position", "rank")))
    label_ranks = labels.groupBy(col("value").alias("label")).agg(
        ranks_by_position["rank"].alias("label_ranks")
    )

    rows = df.select(
        finite_or_null(label).alias("label"), to_double_array(columns).alias("values")
    )
    rows = rows.where(col("label").isNotNull())
    counts = (
        join_lookup_table(
            rows, label_ranks, ["label"], 8 * len(columns) + 64, broadcast_bytes, store
        )
        .select("label", "label_ranks", posexplode("values").alias("position", "value"))
        .where(is_finite("value"))
        .groupBy("position", "value")
        .agg(
            count("*").alias("n"),
            F.sum("label").alias("its_labels"),
            F.sum(get("label_ranks", "position")).alias("its_label_ranks"),
        )
    )
    values = _with_deviations(counts, n_rows, store, all_labels=col("its_labels"))
    label_deviations = col("its_labels") - col("n") * col("all_labels") / col("total")
    sums = values.groupBy("position").agg(
        F.sum("n").alias("n"),
        F.sum(col("deviation") * label_deviations).alias("deviation_products"),
        F.sum(col("rank") * col("its_label_ranks")).alias("rank_products"),
        *_norm_aggregates("value"),
    )

    def correlation(kind):
        norms = col(f"value_{kind}_norm") * col(f"label_{kind}_norm")
        return try_divide(f"{kind}_products", norms)

    correlations = sums.join(
        labels.groupBy("position").agg(*_norm_aggregates("label")), "position"
    ).select(
        "position",
        "n",
        correlation("deviation").alias("pearson"),
        correlation("rank").alias("spearman"),
    )
    return reindex_by_column_name(correlations, columns)


def _with_deviations(
    counts: DataFrame, max_group_size: int, store: Store, **sums: Column
) -> DataFrame:
    """Add the mean-centered value (``deviation``) and mean-centered ``rank`` within each column."""
    sums = {"sum": col("value") * col("n"), **sums}
    return with_ranks(
        counts, ["position"], ["value"], sums, max_group_size, store
    ).withColumns(
        {
            "deviation": col("value") - try_divide("sum", "total"),
            "rank": centered_rank(),
        }
    )


def _norm_aggregates(prefix: str) -> list[Column]:
    """Build aggregates for the L2 norms of a column's deviations and ranks (null if constant)."""
    n = col("n")
    not_constant = has_multiple_values(when(n > 0, col("value")))
    return [
        when(not_constant, sqrt(F.sum(n * col(kind) * col(kind)))).alias(
            f"{prefix}_{kind}_norm"
        )
        for kind in ("deviation", "rank")
    ]
