"""Score variants and views that are checked by laws rather than by fixed results."""

import pytest
from pyspark.sql import functions as F

from builders import WEEK, curves, flat_demand, menu, scores_of, stock
from shelfwatch.operators import variants as V
from shelfwatch.operators.timeline import score, timeline
from shelfwatch.plans.scoring import Scoring
from shelfwatch.plans.variants import category_scores
from shelfwatch.schemas import CATEGORY_CURVES, LAST_MINUTE, PRODUCT_CATEGORIES, PRODUCT_SALES


@pytest.fixture(scope="module")
def inputs(spark):
    m = menu(spark, [("A", "Green Salad", 1, 100), ("A", "Iced Tea", 2, 100), ("B", "Green Salad", 3, 101)])
    c = curves(spark, [stock(1, {0: 1, 5040: 0}), stock(2, {0: 1}), stock(3, {0: 0, 5040: 1}), flat_demand(100), flat_demand(101)])
    return Scoring(m, c)


def test_equal_weights_give_the_plain_score(inputs):
    weights = inputs.stock.select("week_start", "product").distinct().withColumn("weight", F.lit(3.0))
    weighted = V.with_weights(inputs.scored_stock(), weights)
    assert weighted.count() == 3
    got = score(timeline(weighted, inputs.scored_demand(), inputs.keys, weight="weight"), inputs.keys)
    assert scores_of(got) == pytest.approx(scores_of(inputs.scores()), abs=1e-12)


def test_weights_are_units_sold(spark, inputs):
    """Location A has a salad for half the week and tea for all of it."""
    rows = [(1, "A", WEEK, "Green Salad", 5), (2, "B", WEEK, " green salad", 4), (3, "B", WEEK, "Iced Tea", None), (4, "B", WEEK, "Soup", 3)]
    popularity = V.product_popularity(spark.createDataFrame(rows, PRODUCT_SALES))
    weighted = V.with_weights(inputs.scored_stock(), popularity)
    assert {r["product"]: r.weight for r in weighted.collect()} == {"Green Salad": 9, "Iced Tea": 6}  # tea: the average of 9 and 3
    got = scores_of(score(timeline(weighted, inputs.scored_demand(), inputs.keys, weight="weight"), inputs.keys))
    assert got["A", WEEK] == pytest.approx((9 * 0.5 + 6) / 15) and got["B", WEEK] == pytest.approx(0.5)
    assert {r.weight for r in V.with_weights(inputs.scored_stock(), popularity.where("false")).collect()} == {1.0}


def test_categories_have_their_own_demand(spark, inputs):
    """Demand for salads falls in the first half of the week; the other categories have no sound curve."""
    categories = spark.createDataFrame([("Green Salad", "salads"), ("green salad ", "zero"), ("Soup", "soups")], PRODUCT_CATEGORIES)
    early, late = ([0, 5039, 5040, LAST_MINUTE], [1 / 5040, 1 / 5040, 0.0, 0.0]), ([0, 5039, 5040, LAST_MINUTE], [0.0, 0.0, 1 / 5040, 1 / 5040])
    rows = [
        (1, "A", WEEK, "salads", [0, 9], [1.0, 1.0]),
        (3, "A", WEEK, "salads", *late),
        (2, "A", WEEK, "salads", *early),
        (4, "A", WEEK, V.UNLISTED, None, None),
        (5, "A", WEEK, "soups", *early),
    ]
    found = category_scores(inputs, categories, spark.createDataFrame(rows, CATEGORY_CURVES)).collect()
    assert {(r.location, r.category): (r.products, r.own_curve, round(r.qos, 9)) for r in found} == {
        ("A", "salads"): (1, True, 1.0), ("A", V.UNLISTED): (1, False, 1.0), ("B", "salads"): (1, False, 0.5),
    }


def test_category_scores_weigh_up_to_the_plain_score(spark, inputs):
    categories = spark.createDataFrame([("Green Salad", "salads")], PRODUCT_CATEGORIES)
    rows = category_scores(inputs, categories, spark.createDataFrame([], CATEGORY_CURVES)).where("location = 'A'").collect()
    total = sum(r.qos * r.products for r in rows) / sum(r.products for r in rows)
    assert total == pytest.approx(scores_of(inputs.scores())["A", WEEK], abs=1e-12)


def test_correction_keeps_full_availability(spark):
    sc = Scoring(menu(spark, [("A", "p", 1, 100)]), curves(spark, [stock(1, {0: 1}), flat_demand(100)]))
    row = V.censoring_corrected(sc.timeline()).first()
    assert (row.qos, row.corrected_qos, row.demand_moved) == pytest.approx((1.0, 1.0, 0.0), abs=1e-9)
