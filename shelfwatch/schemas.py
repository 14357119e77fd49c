"""Declared schemas and constants of the availability scoring tables.

Every table is read with one of these schemas; nothing is inferred.  Time is an
integer minute offset into a week that starts at midnight on ``week_start``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Minutes in one week; minute m runs from 0 to WEEK_MINUTES - 1.
WEEK_MINUTES = 10080
LAST_MINUTE = WEEK_MINUTES - 1
DAY_MINUTES = 1440
HOUR_MINUTES = 60

# Curve types the scoring job recognises, compared exactly.
INVENTORY = "inventory"
CONSUMPTION = "consumption_profile"

# Score at or above which a location-week counts as good service.
GOOD_SERVICE_LEVEL = 0.75

# Accepted band for a demand curve's weekly total.
DEMAND_TOTAL_LOW = 0.98
DEMAND_TOTAL_HIGH = 1.02

# Key of independent work: one location in one week.
KEY = ["location", "week_start"]

MENU_DAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("inventory_curve_id", T.LongType()),
        T.StructField("consumption_profile_curve_id", T.LongType()),
    ]
)

CURVES = T.StructType(
    [
        T.StructField("curve_id", T.LongType()),
        T.StructField("curve_type", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("x", T.ArrayType(T.IntegerType())),
        T.StructField("y", T.ArrayType(T.DoubleType())),
    ]
)

CURVE_FEED = T.StructType(
    [
        T.StructField("curve_id", T.LongType()),
        T.StructField("curve_type", T.StringType()),
        T.StructField("week_start", T.StringType()),
        T.StructField("x", T.StringType()),
        T.StructField("y", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PUBLISHED_SCORES = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("qos", T.DoubleType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

PRODUCT_SALES = T.StructType(
    [
        T.StructField("sales_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("units_sold", T.LongType()),
    ]
)

PRODUCT_CATEGORIES = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

CATEGORY_CURVES = T.StructType(
    [
        T.StructField("category_curve_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("x", T.ArrayType(T.IntegerType())),
        T.StructField("y", T.ArrayType(T.DoubleType())),
    ]
)

SCORES = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("qos", T.DoubleType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "menu_days": MENU_DAYS,
    "curves": CURVES,
    "curve_feed": CURVE_FEED,
    "published_scores": PUBLISHED_SCORES,
    "product_sales": PRODUCT_SALES,
    "product_categories": PRODUCT_CATEGORIES,
    "category_curves": CATEGORY_CURVES,
}


def require_columns(df, columns, what: str) -> None:
    """Raise TypeError unless ``df`` is a DataFrame, ValueError unless it holds every column in ``columns``.

    Operators check their inputs up front, from the schema alone, so a wrong
    frame fails when the plan is built rather than inside a running job.
    """
    from pyspark.sql import DataFrame

    if not isinstance(df, DataFrame):
        raise TypeError(f"{what} must be a DataFrame, not {type(df).__name__}")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
