"""Where jobs keep the tables they write when no output folder is given."""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` or what was set on the context.

    A session on one machine may go without and then uses its warehouse folder; on a cluster that
    folder can be on a local disk, so there a missing setting raises.
    """
    conf = spark.sparkContext.getConf()
    for value in (
        conf.get("spark.checkpoint.dir", None),
        spark.sparkContext.getCheckpointDir(),
    ):
        if value:
            return value.rstrip("/")
    if not re.match(r"local($|\[)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or pass an output folder")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwatch"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of job ``name``."""
    stamp = _dt.datetime.now().strftime("%Y%m%d%H%M%S")
    return f"{shared_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a folder; sets one under the shared root if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = run_folder(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
