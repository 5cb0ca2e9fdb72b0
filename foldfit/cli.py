"""Command-line interface: ``python -m foldfit COMMAND ...``.

Each command is a function that takes a SparkSession first. Its other positional parameters are
paths, its keyword-only parameters are options, and its return value is printed.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldfit.columns import LABEL, SHARES, UNUSED_MEASURES, URL
from foldfit.jobs import exploration, forecast, labels, monthly_models
from foldfit.jobs.configured import run_configured
from foldfit.jobs.export import export_log_labels
from foldfit.jobs.holdout import (
    compare_saved_results,
    run_holdout,
    run_named_holdout,
    run_table_holdout,
    run_variants,
)
from foldfit.jobs.merge_layouts import merge_layouts
from foldfit.jobs.model_table import prepare_model_table
from foldfit.jobs.resume import read_completed_seeds, resume_holdout
from foldfit.jobs.saved_models import save_variant_models
from foldfit.operators.prepare import build_log_examples
from foldfit.plans.recipes import VARIANTS
from foldfit.plans.splits import SEEDS
from foldfit.queries.catalog import ANALYSES
from foldfit.session import build_session
from foldfit.sources.csv_files import read_csv
from foldfit.sources.folders import require_paths_absent, write_table
from foldfit.sources.results import read_results
from foldfit.streaming import holdouts, ingest, monitor, scores, statistics
from foldfit.streaming.runner import StreamOptions

_MAX_DISPLAY_ROWS = 100

_OPTIONS = {
    "variant": {"choices": list(VARIANTS), "help": "how the features are prepared"},
    "seeds": {
        "type": int,
        "nargs": "+",
        "metavar": "SEED",
        "help": "one holdout runs for each",
    },
    "drop": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "columns that are not features",
    },
    "label": {"metavar": "COLUMN", "help": "the column to predict"},
    "key": {"metavar": "COLUMN", "help": "rows that agree in this column share a fold"},
    "no_key": {"action": "store_true", "help": "let each row draw its fold for itself"},
    "any_header": {
        "action": "store_true",
        "help": "take fields by position, whatever headers say",
    },
    "skip_refused": {
        "action": "store_true",
        "help": "list files without the label, and go on",
    },
    "parquet": {"action": "store_true", "help": "the table is Parquet, not CSV"},
    "raw": {
        "action": "store_true",
        "help": "the files end in shares, not in its logarithm",
    },
    "max_scans": {
        "type": int,
        "metavar": "N",
        "help": "stop after this many scans of five seeds",
    },
    "open_month": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the first month that is still being loaded, if not the current one",
    },
    "interval": {
        "help": "keep running, with a batch every '1 minute' or so, instead of ending"
    },
    "output": {"metavar": "FOLDER", "help": "also write all rows here as Parquet"},
}

_COMMANDS: list[Callable] = []


def _command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


def _read(spark: SparkSession, table: str, parquet: bool) -> DataFrame:
    return spark.read.parquet(table) if parquet else read_csv(spark, table)


@_command
def holdout(
    spark,
    files,
    output,
    *,
    variant="plain",
    seeds=SEEDS,
    drop=UNUSED_MEASURES,
    any_header=False,
):
    """Fit and evaluate a linear model on labelled article CSV files, once per seed."""
    run_holdout(spark, files, output, variant, seeds, drop, any_header)
    return read_results(spark, output)


@_command
def holdout_table(
    spark,
    table,
    output,
    *,
    label=LABEL,
    key=URL,
    no_key=False,
    variant="plain",
    seeds=SEEDS,
    drop=(URL, *UNUSED_MEASURES),
    parquet=False,
    skip_refused=False,
):
    """Run holdout evaluation on any table. CSV columns are resolved from each file's header."""
    key = None if no_key else key
    if parquet:
        run_table_holdout(
            spark.read.parquet(table), output, label, key, variant, seeds, drop
        )
    else:
        run_named_holdout(
            spark, table, output, label, drop, key, variant, seeds, skip_refused
        )
    return read_results(spark, output)


@_command
def resume(
    spark,
    files,
    output,
    *,
    variant="plain",
    seeds=SEEDS,
    max_scans=None,
    any_header=False,
):
    """Resume holdout evaluation, skipping seeds already completed in the output folder."""
    resume_holdout(
        spark, files, output, variant, seeds, max_scans=max_scans, any_header=any_header
    )
    return read_completed_seeds(spark, output).orderBy("seed")


@_command
def compare(spark, files, output, *, seeds=SEEDS, any_header=False):
    """Run all three variants in a single scan and compare their errors."""
    run_variants(spark, files, output, seeds=seeds, any_header=any_header)
    return compare_saved_results(spark, output)


@_command
def save_models(spark, articles, output, *, seeds=SEEDS):
    """Save a pyspark.ml PipelineModel for each variant and seed."""
    examples = build_log_examples(spark.read.parquet(articles))
    return save_variant_models(examples, output, seeds=seeds).drop("coefficients")


@_command
def configured(spark, articles, configs, output, *, seeds=SEEDS):
    """Run holdout evaluation for each row of a config table."""
    tables = map(spark.read.parquet, (articles, configs))
    metrics = run_configured(*tables, output, seeds)
    return metrics.orderBy("config_id", "seed")


@_command
def explore(spark, files, output):
    """Report the shape, first rows, column statistics and covariances of raw CSV files."""
    return exploration.explore_files(spark, files, output)


@_command
def explore_table(spark, table, output, *, label=SHARES, parquet=False):
    """Profile the numeric columns of any table, producing the same report as explore."""
    return exploration.explore_table(_read(spark, table, parquet), output, label)


@_command
def export(spark, files, output, *, any_header=False):
    """Convert raw CSV files to labelled CSV files, with log shares as the label."""
    return export_log_labels(spark, files, output, any_header)


@_command
def merge_files(spark, files, output):
    """Merge raw and labelled CSV files with different schemas into one typed table."""
    merge_layouts(spark, files, output)


@_command
def prepare(spark, articles, output):
    """Write the features and label of valid articles to a table."""
    prepare_model_table(spark.read.parquet(articles), output)


@_command
def train(spark, articles, model, *, variant="plain"):
    """Fit a model on all valid articles and save it as a JSON file."""
    forecast.train(spark.read.parquet(articles), model, variant)


@_command
def score(spark, deliveries, model, output):
    """Predict shares for the latest version of each new article."""
    forecast.score_latest_versions(spark.read.parquet(deliveries), model, output)


@_command
def merge_labels(spark, articles, readings, output):
    """Upsert share readings into a label table initialized from the articles' share counts."""
    labels.initialize_labels(spark.read.parquet(articles), output)
    labels.upsert_readings(spark.read.parquet(readings), output)


@_command
def refit(spark, articles, output, *, open_month=None):
    """Refresh the model for each completed monthly load from the articles table."""
    open_month = open_month or datetime.now(timezone.utc).date()
    monthly_models.apply_loads(spark.read.parquet(articles), output, open_month)
    return (
        monthly_models.read_models(spark, output)
        .drop("coefficients")
        .orderBy("load_month")
    )


@_command
def watch_files(spark, inbox, output, *, raw=False, interval=None, any_header=False):
    """Ingest new CSV files exactly once and quarantine invalid lines."""
    ingest.run_ingest(spark, inbox, output, raw, StreamOptions(interval), any_header)


@_command
def watch_scores(spark, inbox, model, output, *, interval=None):
    """Score each incoming article version once."""
    return scores.start_scoring(spark, inbox, model, output, StreamOptions(interval))


@_command
def watch_statistics(spark, inbox, output, *, interval=None):
    """Update column statistics per publication month as data arrives."""
    return statistics.start_statistics(spark, inbox, output, StreamOptions(interval))


@_command
def watch_holdouts(spark, inbox, output, *, seeds=SEEDS, interval=None):
    """Update the holdout models and their error metrics as data arrives."""
    return holdouts.start_holdouts(spark, inbox, output, StreamOptions(interval), seeds)


@_command
def watch_errors(spark, deliveries, readings, model, output, *, interval=None):
    """Monitor a model's live prediction error by publication date."""
    options = StreamOptions(interval)
    return monitor.start_monitor(spark, deliveries, readings, model, output, options)


def _analyze(
    spark: SparkSession, analysis: Callable, tables: str, output: str | None
) -> DataFrame:
    if output is None:
        return analysis(spark, tables)
    require_paths_absent(spark, output)
    return write_table(analysis(spark, tables), output)


def _add_subparser(subparsers, name: str, help_text: str) -> argparse.ArgumentParser:
    return subparsers.add_parser(
        name,
        help=help_text.replace("%", "%%"),
        description=help_text,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldfit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        command = _add_subparser(
            commands, function.__name__.replace("_", "-"), function.__doc__
        )
        command.set_defaults(run=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + name.replace("_", "-")
                command.add_argument(flag, default=parameter.default, **_OPTIONS[name])
            else:
                command.add_argument(name)

    analyze = _add_subparser(
        commands, "analyze", "Run a ready-made analysis of a folder of tables."
    )
    analyses = analyze.add_subparsers(required=True, metavar="ANALYSIS")
    for name, analysis in ANALYSES.items():
        command = _add_subparser(analyses, name, analysis.__doc__.partition("\n")[0])
        command.set_defaults(run=_analyze, analysis=analysis)
        command.add_argument("tables")
        command.add_argument("--output", **_OPTIONS["output"])
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command with the given SparkSession."""
    kwargs = dict(vars(args))
    result = kwargs.pop("run")(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
    elif result is not None:
        print(json.dumps(result, indent=2))


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foldfit").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        except (ValueError, FileExistsError, FileNotFoundError) as error:
            parser.exit(1, f"foldfit: {error}\n")
