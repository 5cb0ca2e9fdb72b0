"""Resumable version of the main holdout job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldfit.jobs.holdout import evaluate, scan_input
from foldfit.plans.recipes import get_recipe
from foldfit.plans.splits import SEEDS
from foldfit.sources import results
from foldfit.sources.folders import publish_if_absent, require_paths_absent
from foldfit.sources.tables import create_small_dataframe
from foldfit.sources.versions import VersionedTable

_PROGRESS_SCHEMA = f"{results.RESULT_SCHEMA}, attempt int, task string"


def _get_progress_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_folder}/progress", _PROGRESS_SCHEMA)


def read_completed_seeds(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the results committed so far, each with the ``attempt`` that computed it."""
    return _get_progress_table(spark, output_folder).read_all().drop("task")


def resume_holdout(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    variant: str = "plain",
    seeds: Sequence[int] = SEEDS,
    seeds_per_scan: int = 5,
    max_scans: int | None = None,
    any_header: bool = False,
) -> bool:
    """Evaluate the pending seeds and return whether the job is complete.

    Results are checkpointed after each scan. ``max_scans`` ends an attempt early, for example to
    fit a batch window. ``results`` and ``summary`` are published once all seeds are complete; after
    that, further attempts are no-ops.
    """
    recipe = get_recipe(variant)
    progress = _get_progress_table(spark, output_folder)
    writers_by_path = {
        f"{output_folder}/{results.RESULTS_FOLDER}": results.write_results,
        f"{output_folder}/{results.SUMMARY_FOLDER}": results.write_summary,
    }
    task = f"variant {variant} of {input_folder.rstrip('/')} for seeds {sorted(seeds)}"
    completed = progress.read_all().collect()
    if not completed:
        require_paths_absent(spark, *writers_by_path)
    elif completed[0].task != task:
        raise ValueError(f"{output_folder} holds another job: {completed[0].task}")

    attempt = 1 + max((row.attempt for row in completed), default=0)
    pending_seeds = sorted(set(seeds) - {row.seed for row in completed})
    seed_batches = [
        pending_seeds[i : i + seeds_per_scan]
        for i in range(0, len(pending_seeds), seeds_per_scan)
    ]
    for batch in seed_batches[:max_scans]:
        outcomes = evaluate(
            scan_input(spark, input_folder, batch, any_header=any_header), recipe
        )
        records = ((*outcome.record, attempt, task) for outcome in outcomes)
        progress.commit(
            create_small_dataframe(spark, records, _PROGRESS_SCHEMA).coalesce(1)
        )
    if max_scans is not None and max_scans < len(seed_batches):
        return False

    for folder, writer in writers_by_path.items():
        publish_if_absent(progress.read_all(), folder, writer)
    return True
