"""Update the model incrementally with each month's load, without rereading earlier loads.

Each load's moments are stored with the ``loaded_at`` range it covers. Models are fitted from these
moments alone, so months may be applied in any order, and a month may be split across batches.
"""

import logging
from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from foldfit.functions.dates import utc_month
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.records import MOMENTS_TYPE
from foldfit.operators.summaries import (
    merge_moments,
    compute_moments,
    solve_each,
    with_preceding_moments,
)
from foldfit.operators.validation import MIN_TRAINING_ROWS
from foldfit.solvers.linear import least_squares
from foldfit.sources.tables import create_small_dataframe
from foldfit.sources.versions import VersionedTable

log = logging.getLogger(__name__)

# ``n_rows`` includes invalid rows; ``first`` and ``last`` are epoch microseconds.
_LOAD_RANGE_SCHEMA = "load_month date, n_rows bigint, first bigint, last bigint"
_MODEL_SCHEMA = (
    "n_total bigint, intercept double, coefficients array<double>, train_rmse double"
)


def _get_loads_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/loads", f"{_LOAD_RANGE_SCHEMA}, moments {MOMENTS_TYPE}"
    )


def _get_models_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/models", f"load_month date, {_MODEL_SCHEMA}"
    )


def _refit(moments, earlier):
    cumulative = earlier + moments
    if cumulative.n < MIN_TRAINING_ROWS:
        yield cumulative.n, None, None, None
    else:
        model = least_squares(cumulative)
        yield cumulative.n, model.intercept, model.coefficients, model.rmse(cumulative)


def apply_loads(
    articles: DataFrame, folder: str, open_month: date | None = None
) -> dict:
    """Update the stored model for each UTC month of ``loaded_at`` with the given rows.

    A scan of ``loaded_at`` alone finds the months with new data, and only those are read in full.
    Rows outside a month's stored ranges are appended. A load that covers stored ranges replaces
    them if it has more rows. Rows within stored ranges count as already applied, so reruns are
    idempotent. Any other overlap is rejected. ``open_month`` and later months are excluded.

    Returns the counts of newly applied and previously applied rows.
    """
    spark = articles.sparkSession
    loaded_at = col("loaded_at")
    if open_month is not None:
        cutoff = datetime(open_month.year, open_month.month, 1, tzinfo=timezone.utc)
        articles = articles.where(loaded_at < cutoff)
    with_month = articles.withColumn("load_month", utc_month(loaded_at))
    micros = unix_micros(loaded_at)
    range_aggs = (
        count("*").alias("n_rows"),
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
    )
    incoming_loads = (
        with_month.where(loaded_at.isNotNull())
        .groupBy("load_month")
        .agg(*range_aggs)
        .collect()
    )

    loads_table = _get_loads_table(spark, folder)
    stored_loads = loads_table.read().drop("moments").collect()
    new_loads = [
        load
        for load in incoming_loads
        if _is_new_load(load, _find_overlapping_loads(load, stored_loads))
    ]
    if new_loads:
        range_filters = (
            loaded_at.between(*(timestamp_micros(lit(bound)) for bound in load[2:]))
            for load in new_loads
        )
        examples = build_log_examples(with_month.where(reduce(or_, range_filters)))
        new_moments = compute_moments(examples.rows, examples.columns, by="load_month")
        replaced_starts = [
            stored.first
            for load in new_loads
            for stored in _find_overlapping_loads(load, stored_loads)
        ]
        retained_loads = loads_table.read().where(~col("first").isin(replaced_starts))
        loads_table.commit(
            retained_loads.unionByName(
                create_small_dataframe(spark, new_loads, _LOAD_RANGE_SCHEMA).join(
                    new_moments, "load_month"
                )
            )
        )

    # Models share the loads table's version, so this recovers a run that failed between the commits.
    monthly_moments = with_preceding_moments(
        merge_moments(loads_table.read().select("load_month", "moments")), "load_month"
    )
    _get_models_table(spark, folder).commit(
        solve_each(monthly_moments, _refit, _MODEL_SCHEMA), loads_table.last_version()
    )

    n_new, n_incoming = (
        sum(load.n_rows for load in loads) for loads in (new_loads, incoming_loads)
    )
    counts = {"rows_applied": n_new, "rows_applied_before": n_incoming - n_new}
    log.info("%s", counts)
    return counts


def _find_overlapping_loads(load: Row, stored_loads: list[Row]) -> list[Row]:
    return [
        stored
        for stored in stored_loads
        if stored.first <= load.last and load.first <= stored.last
    ]


def _is_new_load(load: Row, overlapping: list[Row]) -> bool:
    n_stored = sum(stored.n_rows for stored in overlapping)
    covers_stored = all(
        load.first <= stored.first and stored.last <= load.last
        for stored in overlapping
    )
    if covers_stored and load.n_rows > n_stored:
        return True
    first = min(stored.first for stored in overlapping)
    last = max(stored.last for stored in overlapping)
    if first <= load.first and load.last <= last and load.n_rows <= n_stored:
        return False
    raise ValueError(
        f"the rows of {load.load_month:%Y-%m} overlap those applied before in part; "
        "offer the whole month, or only what was loaded since"
    )


def read_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return one model per ``load_month``; null until there are enough rows to fit one."""
    return _get_models_table(spark, folder).read()
