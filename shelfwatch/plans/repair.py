"""The scoring job on repaired inputs, so that fewer location-weeks are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import repair
from shelfwatch.plans import scoring
from shelfwatch.schemas import CURVES, KEY, MENU_DAYS
from shelfwatch.session import run_folder
from shelfwatch.sources import tables


def run_repair_and_score(spark: SparkSession, menu: DataFrame, curves: DataFrame, out_dir: str) -> DataFrame:
    """Repair both tables, then check and score them; every score says if the repairs rescued it.

    Writes to ``out_dir``: the repaired ``menu_days`` and ``curves``, the log ``repairs``, and the
    ``quarantine`` and ``scores`` of the scoring job.
    """
    stored = []
    logs = []
    for name, schema, (table, log) in (
        ("menu_days", MENU_DAYS, repair.repair_menu(menu)),
        ("curves", CURVES, repair.repair_curves(curves)),
    ):
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        stored.append(spark.read.schema(schema).parquet(f"{out_dir}/{name}"))
        logs.append(log)
    logs[0].unionByName(logs[1]).write.mode("overwrite").parquet(f"{out_dir}/repairs")
    scores = scoring.run_score_job(spark, *stored, out_dir)
    delivered = scoring.scored_keys(menu, curves).withColumn("delivered", F.lit(True))
    return scores.join(delivered, KEY, "left").select(*KEY, "qos", F.col("delivered").isNull().alias("rescued"))


def repair_and_score(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of the repaired menu and curves of ``tables_dir``."""
    out_dir = out_dir or run_folder(spark, "repair_and_score")
    return run_repair_and_score(spark, tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir), out_dir)
