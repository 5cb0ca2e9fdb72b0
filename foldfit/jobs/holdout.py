"""Main job: run repeated holdout evaluation on labelled CSV files and save the error metrics."""

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, median

from foldfit.columns import LABEL, SHARES, UNUSED_MEASURES, URL
from foldfit.functions.numeric import all_finite, count_finite
from foldfit.operators.csv_lines import (
    is_loaded,
    naming_foreign_files,
    observe_lines,
    parse_lines,
    select_typed_columns,
)
from foldfit.operators.prepare import (
    Examples,
    validate_features,
    columns_except,
    require_columns,
    trim_column_names,
)
from foldfit.operators.summaries import collect_fold_moments
from foldfit.operators.validation import ERRORS_SCHEMA
from foldfit.plans.recipes import VARIANTS, FittedModel, Recipe, get_recipe
from foldfit.plans.splits import (
    ROW_ADDRESS,
    SEEDS,
    Splits,
    holdouts,
    random_holdouts,
    with_row_address,
)
from foldfit.solvers.moments import Moments
from foldfit.sources import results
from foldfit.sources.csv_files import read_lines, text_scan_settings
from foldfit.sources.folders import require_paths_absent
from foldfit.sources.named_csv import NamedCsv, read_named_csv
from foldfit.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class ScanResult:
    """Fold moments and metadata from a single pass over the input, shared by all variants."""

    features: tuple[str, ...]
    schema: dict[str, str]
    findings: dict
    folds: dict[int, tuple[Moments, Moments]]
    seconds: float


@dataclass(frozen=True)
class HoldoutResult:
    """Result for one seed. ``time_ms`` covers split to evaluation, including the shared scan."""

    train_rmse: float
    test_rmse: float
    time_ms: int
    seed: int
    model: FittedModel

    @property
    def record(self) -> tuple:
        return tuple(getattr(self, name) for name in results.RESULT_COLUMNS)


def _resolve_feature_columns(
    df: DataFrame, label: str, drop: Sequence[str]
) -> tuple[str, ...]:
    features = columns_except(df, [label, *drop])
    validate_features(df, features, label)
    return features


def summarize_folds(
    examples: Examples, splits: Splits
) -> dict[int, tuple[Moments, Moments]]:
    """Compute train and test moments for each seed in one pass. Raise if any fold is empty."""
    folds = dict(
        zip(splits.ids, collect_fold_moments(examples.rows, examples.columns, splits))
    )
    for seed, (train, test) in folds.items():
        if not (train.n and test.n):
            raise ValueError(
                f"seed {seed} has an empty fold: {train.n} train, {test.n} test"
            )
    return folds


def _scan(
    examples: Examples, splits: Splits, get_scan_stats: Callable[[int], dict]
) -> ScanResult:
    """Run and time the scan, then call ``get_scan_stats`` with the number of rows used."""
    start_time = time.monotonic()
    folds = summarize_folds(examples, splits)
    seconds = time.monotonic() - start_time
    dtypes = dict(examples.rows.dtypes)
    schema = {name: dtypes[name] for name in examples.columns}
    n_rows = sum(fold.n for fold in folds[splits.ids[0]])
    return ScanResult(examples.features, schema, get_scan_stats(n_rows), folds, seconds)


def _splits(seeds: Iterable[int], key: str | None) -> Splits:
    return random_holdouts(seeds) if key is None else holdouts(seeds, key)


def scan_input(
    spark: SparkSession,
    folder: str,
    seeds: Iterable[int],
    drop: Sequence[str] = UNUSED_MEASURES,
    any_header: bool = False,
) -> ScanResult:
    """Scan the valid lines in a folder of labelled article files."""
    with text_scan_settings(spark), naming_foreign_files():
        parsed = parse_lines(read_lines(spark, folder), None if any_header else LABEL)
        lines, counts = observe_lines(parsed, LABEL)
        df = select_typed_columns(lines.where(is_loaded()), LABEL)
        examples = Examples(df, _resolve_feature_columns(df, LABEL, [URL, *drop]))
        return _scan(examples, holdouts(seeds), lambda _: counts.get)


def scan_table(
    df: DataFrame,
    label: str,
    key: str | None,
    seeds: Iterable[int],
    drop: Sequence[str],
) -> ScanResult:
    """Scan any table, using only rows whose features and label are finite."""
    label, key = label.strip(), key and key.strip()
    df = trim_column_names(with_row_address(df) if key is None else df)
    require_columns(df, [key or ROW_ADDRESS])
    features = _resolve_feature_columns(df, label, [key or ROW_ADDRESS, *drop])
    counts = Observation()
    valid_df = df.observe(counts, F.count("*").alias("n")).where(
        all_finite([*features, label])
    )

    def get_scan_stats(n_used: int) -> dict:
        return {"rows_used": n_used, "rows_skipped": counts.get["n"] - n_used}

    return _scan(
        Examples(valid_df, features, label), _splits(seeds, key), get_scan_stats
    )


def scan_named_files(
    source: NamedCsv,
    label: str,
    key: str | None,
    seeds: Iterable[int],
    drop: Sequence[str],
) -> ScanResult:
    """Scan lines with a finite label and features (the non-excluded columns common to all files)."""
    totals = source.totals()
    n_files = source.count_names()
    if not totals["files_accepted"]:
        raise ValueError(f"no file has a column {label}")
    partial_columns = [
        name for name, count in n_files.items() if count < totals["files_accepted"]
    ]
    if key is not None and (key in partial_columns or key not in n_files):
        raise ValueError(f"not every file has the key column {key}")
    excluded = {label, key, SHARES, *partial_columns, *(name.strip() for name in drop)}
    features = tuple(name for name in n_files if name not in excluded)
    df = source.rows([*features, label], [] if key is None else [key])
    validate_features(df, features, label)

    def get_scan_stats(n_used: int) -> dict:
        n_skipped = totals.pop("lines_in_accepted_files") - n_used
        counts = {"rows_used": n_used, "rows_skipped": n_skipped}
        return {**totals, "names_not_in_all_files": partial_columns, **counts}

    valid_examples = Examples(df.where(all_finite([*features, label])), features, label)
    try:
        return _scan(valid_examples, _splits(seeds, key), get_scan_stats)
    except ValueError:
        counts = df.agg(count_finite(features)).first()[0]
        if any(counts) and (
            non_numeric := [name for name, n in zip(features, counts) if not n]
        ):
            raise ValueError(
                f"these columns are not numeric: {', '.join(non_numeric)}"
            ) from None
        raise


def evaluate(scan: ScanResult, recipe: Recipe) -> list[HoldoutResult]:
    """Fit and evaluate the recipe for each seed in the scan."""
    seed_results = []
    for seed, (train, test) in scan.folds.items():
        start_time = time.monotonic()
        model = recipe.fit(scan.features, train)
        metrics = model.linear.rmse(train), model.linear.rmse(test)
        time_ms = int(1000 * (scan.seconds + time.monotonic() - start_time))
        seed_results.append(HoldoutResult(*metrics, time_ms, seed, model))
    return seed_results


def _save_results(
    spark: SparkSession, scan: ScanResult, recipe: Recipe, output: str
) -> dict:
    seed_results = evaluate(scan, recipe)
    df = create_small_dataframe(
        spark, (result.record for result in seed_results), results.RESULT_SCHEMA
    )
    results.write_results(df, f"{output}/{results.RESULTS_FOLDER}")
    results.write_summary(df, f"{output}/{results.SUMMARY_FOLDER}")
    models = {f"seed {result.seed}": result.model.by_term() for result in seed_results}
    return results.write_report(
        spark, output, {"schema": scan.schema, **scan.findings, **models}
    )


def run_holdout(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    variant: str = "plain",
    seeds: Iterable[int] = SEEDS,
    drop: Sequence[str] = UNUSED_MEASURES,
    any_header: bool = False,
) -> dict:
    """Write ``results`` and ``summary`` to a new output folder and return the job report.

    The report contains the model's input schema, the skipped line count, and each seed's
    coefficients and intercept. Fields are read by position, so a file is rejected if its header
    shows raw data or reordered columns, unless ``any_header`` is set.
    """
    recipe = get_recipe(variant)
    require_paths_absent(spark, output_folder)
    scan = scan_input(spark, input_folder, seeds, drop, any_header)
    return _save_results(spark, scan, recipe, output_folder)


def run_table_holdout(
    df: DataFrame,
    output_folder: str,
    label: str = LABEL,
    key: str | None = URL,
    variant: str = "plain",
    seeds: Iterable[int] = SEEDS,
    drop: Sequence[str] = UNUSED_MEASURES,
) -> dict:
    """Evaluate any table as in ``run_holdout``. Rows with the same ``key`` share a fold.

    All columns except the label, the key and those in ``drop`` are features. Column names are
    trimmed, and unknown names in ``drop`` are ignored. Without a key, each row of a Parquet-backed
    table is assigned to folds based on its storage location.
    """
    spark = df.sparkSession
    recipe = get_recipe(variant)
    require_paths_absent(spark, output_folder)
    return _save_results(
        spark, scan_table(df, label, key, seeds, drop), recipe, output_folder
    )


def run_named_holdout(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    label: str = LABEL,
    drop: Sequence[str] = (URL, *UNUSED_MEASURES),
    key: str | None = None,
    variant: str = "plain",
    seeds: Iterable[int] = SEEDS,
    skip_refused: bool = False,
) -> DataFrame:
    """Evaluate CSV files as in ``run_holdout``, resolving columns by header name in any order.

    The features are the columns common to all files, except the label, the key, ``shares`` and
    ``drop``. Without a key, lines are assigned to folds independently. A file with no label column
    or duplicate column names fails the job; ``skip_refused`` skips it and lists it in ``files``.

    Returns fold sizes and errors per seed, plus the ``full_rmse`` of a fit on all ``n`` rows.
    """
    label = label.strip()
    key = key and key.strip()
    recipe = get_recipe(variant)
    require_paths_absent(spark, output_folder)
    with read_named_csv(spark, input_folder, [label]) as source:
        if not skip_refused:
            source.require_all_accepted()
        scan = scan_named_files(source, label, key, seeds, drop)
        source.files.write.parquet(f"{output_folder}/{results.FILES_FOLDER}")
    _save_results(spark, scan, recipe, output_folder)

    def build_result_row(result: HoldoutResult) -> tuple:
        train, test = scan.folds[result.seed]
        full_moments = train + test
        full_rmse = recipe.fit(scan.features, full_moments).linear.rmse(full_moments)
        metrics = result.train_rmse, result.test_rmse, full_rmse
        return (
            result.seed,
            len(scan.features),
            full_moments.n,
            train.n,
            test.n,
            *metrics,
        )

    schema = f"seed int, n_features int, n bigint, {ERRORS_SCHEMA}, full_rmse double"
    return create_small_dataframe(
        spark, map(build_result_row, evaluate(scan, recipe)), schema
    )


def run_variants(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    recipes: Mapping[str, Recipe] = VARIANTS,
    seeds: Iterable[int] = SEEDS,
    any_header: bool = False,
) -> None:
    """Evaluate several recipes in one scan, writing each to a subfolder of a new output folder."""
    require_paths_absent(spark, output_folder)
    scan = scan_input(spark, input_folder, seeds, any_header=any_header)
    for name, recipe in recipes.items():
        _save_results(spark, scan, recipe, f"{output_folder}/{name}")


def compare_saved_results(
    spark: SparkSession, folder: str, variants: Iterable[str] = VARIANTS
) -> DataFrame:
    """Read each variant's results from its subfolder and aggregate the metrics across seeds."""
    variant_dfs = (
        results.read_results(spark, f"{folder}/{name}").withColumn("variant", lit(name))
        for name in variants
    )
    return (
        reduce(DataFrame.unionByName, variant_dfs)
        .groupBy("variant")
        .agg(
            avg("train_rmse").alias("mean_train_rmse"),
            avg("test_rmse").alias("mean_test_rmse"),
            median("test_rmse").alias("median_test_rmse"),
            F.min("test_rmse").alias("min_test_rmse"),
            F.max("test_rmse").alias("max_test_rmse"),
            avg("time_ms").alias("mean_time_ms"),
        )
    )
