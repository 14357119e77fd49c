"""Applying the curve feed as a stream: keep the curve table and the scores current.

The feed is read with Structured Streaming's file source.  Every micro-batch
runs in ``foreachBatch`` and is written under its batch id, so a batch that
Spark replays after a restart overwrites its own output and nothing is applied
twice; progress lives in the query's checkpoint location.

State is the set of delivered versions, one row per curve id: the latest
``loaded_at`` that decoded, its content, and whether two different versions
share that ``loaded_at`` (a conflict, which leaves the original curve in
place).  Combining states is associative, so any batching of the feed ends in
the same state as processing it at once, and a batch stores only the state of
its own rows.  Now and then all states so far are combined to a whole one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.operators import checks
from shelfwatch.operators import feed as FD
from shelfwatch.plans import feed as feed_jobs
from shelfwatch.plans import scoring
from shelfwatch.schemas import CURVE_FEED, CURVES, QUARANTINE
from shelfwatch.sources import storage

STATE_SCHEMA = (
    "curve_id bigint, loaded_at timestamp_ntz, conflict boolean, curve_type string, "
    "week_start date, x array<int>, y array<double>"
)
_CONTENT = ["curve_type", "week_start", "x", "y"]
STATE_COLUMNS = ["curve_id", "loaded_at", "conflict", *_CONTENT]


def combine_states(*states: DataFrame) -> DataFrame:
    """One state row per curve id from several: latest load wins, differing ties conflict.

    Aggregates with partial combining throughout, as in the batch version
    rule.  A conflict is kept as a row without content, so a later load can
    still replace it and an equal-time load keeps it a conflict.
    """
    rows = states[0]
    for more in states[1:]:
        rows = rows.unionByName(more)
    # Per (id, load): smallest and largest (conflict, content); per id: the latest load with both.
    tagged = F.struct("conflict", *_CONTENT)
    per_load = rows.where(F.col("loaded_at").isNotNull()).groupBy("curve_id", "loaded_at").agg(
        F.min(tagged).alias("lo"), F.max(tagged).alias("hi")
    )
    latest = per_load.groupBy("curve_id").agg(F.max(F.struct("loaded_at", "lo", "hi")).alias("v"))
    conflict = ~F.col("v.lo").eqNullSafe(F.col("v.hi")) | F.col("v.hi.conflict")
    return latest.select(
        "curve_id",
        F.col("v.loaded_at").alias("loaded_at"),
        conflict.alias("conflict"),
        *[F.when(~conflict, F.col(f"v.lo.{c}")).alias(c) for c in _CONTENT],
    ).select(*STATE_COLUMNS)


def batch_state(versions: DataFrame) -> DataFrame:
    """State rows of one batch of decoded versions."""
    return combine_states(
        versions.select("curve_id", "loaded_at", F.lit(False).alias("conflict"), *_CONTENT)
    )


def current_curves(base: DataFrame, state: DataFrame) -> DataFrame:
    """The curve table: base curves with every non-conflicting delivered id replaced."""
    applied = state.where(~F.col("conflict"))
    kept = base.join(applied.select("curve_id"), "curve_id", "left_anti")
    return kept.select(*CURVES.fieldNames()).unionByName(applied.select(*CURVES.fieldNames()))


class FeedApplier:
    """The ``foreachBatch`` function of the feed stream, with its storage layout under ``out_dir``.

    ``out_dir/state/batch=N``: state of batch N's own rows.  ``out_dir/whole/batch=N``:
    combined state of all batches up to N, stored every ``combine_every`` batches.
    ``out_dir/failures/batch=N``: rows of batch N that failed to decode.  With ``menu`` given it also keeps
    ``out_dir/scores`` (and its quarantine) current by rescoring the
    location-weeks each batch touches.
    """

    def __init__(self, spark: SparkSession, base_curves: DataFrame, out_dir: str, menu: DataFrame | None = None, combine_every: int = 20):
        self.spark = spark
        self.base = base_curves
        self.out = out_dir.rstrip("/")
        self.menu = menu
        self.combine_every = combine_every

    def state_before(self, batch_id: int) -> DataFrame:
        whole = [n for n in storage.numbered_children(self.spark, f"{self.out}/whole", "batch=") if n < batch_id][-1:]
        own = [n for n in storage.numbered_children(self.spark, f"{self.out}/state", "batch=") if max(whole, default=-1) < n < batch_id]
        paths = [f"{self.out}/whole/batch={n}" for n in whole] + [f"{self.out}/state/batch={n}" for n in own]
        if not paths:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return combine_states(self.spark.read.schema(STATE_SCHEMA).parquet(*paths))

    def latest_state(self) -> DataFrame:
        return self.state_before(1 << 62)

    def start_scores(self) -> None:
        """Score the starting curves once; a restart keeps the table it already updated."""
        if storage.committed(self.spark, f"{self.out}/scores"):
            return
        quarantine = checks.quarantine_report(self.menu, self.base)
        quarantine.write.mode("overwrite").partitionBy("week_start").parquet(f"{self.out}/quarantine_by_week")
        quarantine = self.spark.read.schema(QUARANTINE).parquet(f"{self.out}/quarantine_by_week")
        scoring.write_scores(
            scoring.location_week_scores(self.menu, self.base, quarantine), f"{self.out}/scores"
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded_path = f"{self.out}/batches/batch={batch_id}"
        FD.decoded(batch).write.mode("overwrite").parquet(decoded_path)
        decoded = self.spark.read.parquet(decoded_path)
        decoded.where(F.col("reason").isNotNull()).select("curve_id", "loaded_at", "reason").write.mode(
            "overwrite"
        ).parquet(f"{self.out}/failures/batch={batch_id}")
        versions = decoded.where(F.col("reason").isNull()).select(
            "curve_id", "curve_type", F.col("week").alias("week_start"), F.col("xs").alias("x"),
            F.col("ys").alias("y"), "loaded_at",
        )
        own_path = f"{self.out}/state/batch={batch_id}"
        batch_state(versions).write.mode("overwrite").parquet(own_path)
        if (batch_id + 1) % self.combine_every == 0:
            # Made from earlier batches and this one, as a replay overwrites the whole state of this batch.
            whole = combine_states(self.state_before(batch_id), self.spark.read.schema(STATE_SCHEMA).parquet(own_path))
            whole.write.mode("overwrite").parquet(f"{self.out}/whole/batch={batch_id}")
        if self.menu is None:
            return
        curves_before = current_curves(self.base, self.state_before(batch_id))
        curves_after = current_curves(self.base, self.state_before(batch_id + 1))
        touched_path = f"{self.out}/touched/batch={batch_id}"
        FD.touched_keys(self.menu, curves_before, curves_after, versions.select("curve_id").distinct()).write.mode(
            "overwrite"
        ).parquet(touched_path)
        touched = self.spark.read.schema("location string, week_start date").parquet(touched_path)
        # Stored once, as checks and scores would each apply all deliveries to the starting curves again.
        curves_path = f"{self.out}/staging/batch={batch_id}/curves"
        feed_jobs.write_curves(curves_after, curves_path)
        stored = self.spark.read.schema(CURVES).parquet(curves_path)
        feed_jobs.rescore_touched(self.spark, self.menu, stored, touched, self.out, f"batch={batch_id}")


def start(
    spark: SparkSession,
    feed_source: str,
    applier: FeedApplier,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the feed stream over the Parquet files at ``feed_source`` (a folder or glob)."""
    reader = spark.readStream.schema(CURVE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(feed_source).writeStream.foreachBatch(applier).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_feed_upsert(
    spark: SparkSession, base_curves: DataFrame, feed_source: str, out_dir: str, **options
) -> DataFrame:
    """Apply the whole available feed and return the current curve table."""
    applier = FeedApplier(spark, base_curves, out_dir)
    query = start(spark, feed_source, applier, f"{out_dir}/checkpoint", **options)
    query.awaitTermination()
    return current_curves(base_curves, applier.latest_state())


def run_rescore_stream(
    spark: SparkSession, menu: DataFrame, base_curves: DataFrame, feed_source: str, out_dir: str, **options
) -> DataFrame:
    """Apply the whole available feed, rescoring touched location-weeks, and return the scores."""
    applier = FeedApplier(spark, base_curves, out_dir, menu)
    applier.start_scores()
    query = start(spark, feed_source, applier, f"{out_dir}/checkpoint", **options)
    query.awaitTermination()
    return scoring.read_scores(spark, f"{out_dir}/scores")


def feed_files(tables_dir: str) -> str:
    """Glob that matches exactly the feed file of a tables folder."""
    return f"{tables_dir.rstrip('/')}/[c]urve_feed.parquet"


def stream_feed_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The curve table after streaming the whole feed of ``tables_dir`` into it."""
    from shelfwatch.session import run_folder
    from shelfwatch.sources import tables

    out_dir = out_dir or run_folder(spark, "stream_feed_upsert")
    curves = run_feed_upsert(spark, tables.curves(spark, tables_dir), feed_files(tables_dir), out_dir)
    curves.write.mode("overwrite").parquet(f"{out_dir}/curves")
    return spark.read.schema(CURVES).parquet(f"{out_dir}/curves")


def stream_rescore(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The score table after streaming the whole feed and rescoring what it touched."""
    from shelfwatch.session import run_folder
    from shelfwatch.sources import tables

    out_dir = out_dir or run_folder(spark, "stream_rescore")
    return run_rescore_stream(
        spark, tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir), feed_files(tables_dir), out_dir
    )

