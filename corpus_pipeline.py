"""Prepare a text corpus: drop poor documents, near copies and benchmark leaks, redact, mix.

Each stage takes (spark, docs, tables_dir) and returns a table; ``run`` stores it as Parquet in the
folder of ``spark.checkpoint.dir`` and reads it again for the next stage, so a lost executor or a
stage that fails repeats no earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import decontaminate, mixing, personal, quality, simhash
from shelfwatch.llm.queries import MIX_LEVELS, table
from shelfwatch.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mixed(docs, MIX_LEVELS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
