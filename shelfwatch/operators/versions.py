"""Scores as they were known at any past time, while the curve feed brought corrections.

Every curve row is valid for a span of load times.  A location-week changes only when a row that attaches
to it begins or ends to be valid, so it is checked and scored once for each of these times, all in one
job, and not once for each time at which anything was loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import arrays as A
from shelfwatch.operators import timeline as TL
from shelfwatch.operators.menu import attach_consumption_curves, attach_inventory_curves, location_profiles, menu_assignments
from shelfwatch.schemas import CURVES, KEY

SPAN = ["since", "until"]


def always() -> Column:
    """Stands for a span without a first time, as joins can't match nulls."""
    return F.lit("0001-01-01").cast("timestamp_ntz")


def never() -> Column:
    """Stands for a span without a last time."""
    return F.lit("9999-12-31").cast("timestamp_ntz")


def curve_spans(curves: DataFrame, versions: DataFrame) -> DataFrame:
    """Curve rows with the times from ``since`` to before ``until`` in which they are current.

    ``versions`` are the decoded deliveries.  A delivery replaces all rows of its curve id; while the
    latest one holds differing versions, the rows of ``curves`` count again.
    """
    content = F.struct("curve_type", "week_start", "x", "y")
    loads = versions.where("loaded_at is not null").groupBy("curve_id", F.col("loaded_at").alias("since")).agg(F.min(content).alias("v"), F.max(content).alias("other"))
    loads = loads.withColumn("v", F.when(F.col("v").eqNullSafe(F.col("other")), F.col("v"))).drop("other")
    first = loads.select("curve_id").distinct().select("curve_id", always().alias("since"), F.lit(None).cast(loads.schema["v"].dataType).alias("v"))
    following = F.lead("since").over(Window.partitionBy("curve_id").orderBy("since"))
    states = loads.unionByName(first).withColumn("until", F.coalesce(following, never()))
    delivered = states.where("v is not null").select("curve_id", "v.*", *SPAN)
    # Curves without a delivery have no state and are always current.
    own = curves.join(states.where("v is null").select("curve_id", *SPAN), "curve_id", "left")
    own = own.withColumns({"since": F.coalesce("since", always()), "until": F.coalesce("until", never())})
    names = [*CURVES.fieldNames(), *SPAN]
    return own.select(*names).unionByName(delivered.select(*names))


def _damaged(demand: bool) -> Column:
    """Whether a curve row makes its location-week invalid by itself."""
    flags = [A.bad_endpoints("x"), A.size0("x") != A.size0("y"), F.coalesce(A.repeated_minutes("x") > 0, F.lit(False))]
    return reduce(Column.__or__, [*flags, A.missing_end_value("x", "y")] if demand else flags)


def score_versions(menu: DataFrame, curves: DataFrame, versions: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every score with the span of load times in which it was known.

    Returns ``location``, ``week_start``, ``qos``, ``known_from`` (null if known before all deliveries) and
    ``known_to`` (null if still known).  A location-week has no row for times at which it was invalid.
    Scores closer than ``tolerance`` to the one before are unchanged.
    """
    spans = curve_spans(curves, versions)
    reused = menu_assignments(menu).groupBy("inventory_curve_id").count().where("count > 1").select("inventory_curve_id", F.lit(True).alias("misused"))
    shared = location_profiles(menu).groupBy("consumption_profile_curve_id").count().where("count > 1").select("consumption_profile_curve_id", F.lit(True).alias("misused"))
    stock = TL.keyed(attach_inventory_curves(menu, spans, "x", "y", *SPAN)).join(reused, "inventory_curve_id", "left")
    stock = stock.select(*KEY, *SPAN, "product", F.col("inventory_curve_id").alias("id"), "x", A.clean_knots("x", "y").alias("knots"), (F.coalesce("misused", F.lit(False)) | _damaged(False)).alias("bad")).withColumn("turns", A.stock_turns("knots")).drop("knots")
    demand = TL.keyed(attach_consumption_curves(menu, spans, "x", "y", *SPAN)).join(shared, "consumption_profile_curve_id", "left")
    demand = demand.select(*KEY, *SPAN, F.col("consumption_profile_curve_id").alias("id"), A.clean_knots("x", "y").alias("knots"), (F.coalesce("misused", F.lit(False)) | _damaged(True)).alias("bad"))

    # Times at which the curves of a location-week change.
    ends = stock.select(*KEY, *SPAN).unionByName(demand.select(*KEY, *SPAN)).distinct()
    times = ends.select(*KEY, F.explode(F.array(*SPAN)).alias("at")).where(F.col("at") < never()).distinct()
    key = [*KEY, "at"]
    stock, demand = (rows.join(times, KEY).where("since <= at and at < until") for rows in (stock, demand))

    # One demand curve, no curve id twice, and no bad curve.
    seen = demand.select(*key, "id", "bad", F.lit(True).alias("demand")).unionByName(stock.select(*key, "id", "bad", F.lit(False).alias("demand")))
    per_id = seen.groupBy(*key, "demand", "id").agg(F.max("bad").alias("bad"), F.count("*").alias("rows"))
    valid = per_id.groupBy(*key).agg(F.count_if("demand").alias("demands"), F.max(F.col("bad") | (F.col("rows") > 1)).alias("bad"))
    valid = valid.where("demands = 1 and not bad").select(*key)
    timeline = TL.timeline(stock, demand, valid, key=key)
    scores = TL.score(timeline, valid, key)

    # Neighbouring times with the same score are one span; a time without a score ends it.
    ordered = Window.partitionBy(*KEY).orderBy("at")
    steps = times.withColumn("to", F.coalesce(F.lead("at").over(ordered), never())).join(scores, key, "left")
    same = F.coalesce(F.abs(F.col("qos") - F.lag("qos").over(ordered)) < tolerance, F.lit(False))
    runs = steps.withColumn("run", F.sum((~same).cast("int")).over(ordered)).where("qos is not null")
    found = runs.groupBy(*KEY, "run").agg(F.min(F.struct("at", "qos")).alias("first"), F.max("to").alias("to"))
    return found.select(*KEY, "first.qos", F.nullif("first.at", always()).alias("known_from"), F.nullif("to", never()).alias("known_to"))
