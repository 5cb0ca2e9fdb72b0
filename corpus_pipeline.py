"""Build a training mix from a raw ``documents`` table in five stages.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. See each stage's operator for how it
handles nulls, empty and long texts, ties, duplicate rows, empty tables and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foldfit.llm.decontamination import decontaminate
from foldfit.llm.mixing import mix_documents
from foldfit.llm.quality import filter_quality
from foldfit.llm.queries import default_mix
from foldfit.llm.simhash import drop_near_duplicates
from foldfit.llm.substring_dedup import remove_repeated_passages
from foldfit.session import build_session
from foldfit.sources.folders import (
    materialize,
    require_paths_absent,
    temporary_work,
    new_work_path,
    write_table,
)
from foldfit.sources.tables import read_table, repartition_small_scan


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts, and sources dominated by them."""
    return filter_quality(docs, host="source")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen under a smaller id, drop emptied documents and recompute ``n_chars``."""
    deduplicated = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the default weights, giving each copy an ``epoch``."""
    return mix_documents(docs, default_mix())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", keep_first_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet.

    Tables are written under ``spark.checkpoint.dir``, and only the final one is kept after the run.
    If ``output`` is given, the final table is written to that new folder instead.
    """
    output = output or new_work_path(spark, "corpus")
    require_paths_absent(spark, output)
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_work(spark):
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_table(final_stage(spark, docs, sf_dir), output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder that holds documents and benchmark")
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
