"""Parquet tables of the scoring job, read with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(tables_dir, f"{name}.parquet"))


def menu_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "menu_days")


def curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "curves")


def curve_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "curve_feed")


def published_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "published_scores")


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_sales")


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_categories")


def category_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_curves")
