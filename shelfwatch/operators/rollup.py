"""Sales by week and category at every level, from small summaries that can be merged.

A summary holds counts and two sketches, one of the distinct listings and one of the units per record.
Merged summaries keep the error limits of single ones, so a later week joins the stored summaries and no
old sales are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.variants import UNLISTED

#: Sizes of the sketches: the distinct count is off by 0.8 % on average, ranks by about 0.2 % of all records.
DISTINCT_BITS = 14
QUANTILE_SIZE = 2000


def sales_summaries(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """One summary per week and category of the given sales.

    A product in several categories counts in the first by code point; names are compared exactly.
    """
    first = categories.where("product is not null").groupBy("product").agg(F.min("category").alias("category"))
    named = sales.join(first, "product", "left").withColumn("category", F.coalesce("category", F.lit(UNLISTED)))
    return named.groupBy("week_start", "category").agg(
        F.count("*").alias("records"),
        F.count("units_sold").alias("known"),
        F.sum("units_sold").alias("units"),
        F.hll_sketch_agg(F.xxhash64("location", "product"), DISTINCT_BITS).alias("listings"),
        F.kll_sketch_agg_bigint("units_sold", QUANTILE_SIZE).alias("amounts"),
    )


def rolled_up(summaries: DataFrame) -> DataFrame:
    """Totals per week and category, per week, per category and over all; null stands for all.

    ``listings`` estimates the number of different products at different locations, ``median_units`` and
    ``p90_units`` the middle and the highest tenth of units per record.
    """
    merged = summaries.cube("week_start", "category").agg(
        F.sum("records").alias("records"),
        F.sum("known").alias("known"),
        F.sum("units").alias("units"),
        F.hll_union_agg("listings").alias("listings"),
        F.kll_merge_agg_bigint("amounts").alias("amounts"),
    )

    def quantile(rank: float) -> F.Column:
        return F.when(F.col("known") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank)))

    return merged.select(
        "week_start",
        "category",
        "records",
        "units",
        F.hll_sketch_estimate("listings").alias("listings"),
        quantile(0.5).alias("median_units"),
        quantile(0.9).alias("p90_units"),
    )
