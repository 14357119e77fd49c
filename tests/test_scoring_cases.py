"""Hand-computed scores: each case isolates one rule of the score."""

import pytest

from builders import WEEK, curves, flat_demand, menu, scores_of, stock
from shelfwatch.operators import checks
from shelfwatch.plans.scoring import location_week_scores
from shelfwatch.schemas import LAST_MINUTE


def score(spark, menu_rows, curve_rows):
    return scores_of(location_week_scores(menu(spark, menu_rows), curves(spark, curve_rows)))


def one(spark, menu_rows, curve_rows, location="Loc A"):
    result = score(spark, menu_rows, curve_rows)
    return result.get((location, WEEK))


def test_constant_half(spark):
    m = [("Loc A", "Apple", 1, 100), ("Loc A", "Pear", 2, 100)]
    c = [stock(1, {0: 3}), stock(2, {0: 0}), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(0.5, abs=1e-12)


def test_step_applies_from_its_minute(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [stock(1, {0: 1, 5040: 0}), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(0.5, abs=1e-12)


def test_fractional_stock_is_out(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [stock(1, {0: 0.5}), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(0.0, abs=1e-15)


def test_one_day_menu_item_counts_all_week(spark):
    import datetime as dt

    m = [("Loc A", "Apple", 1, 100, WEEK + dt.timedelta(days=d)) for d in range(7)]
    m.append(("Loc A", "Pear", 2, 100, WEEK))
    c = [stock(1, {0: 1}), stock(2, {0: 0}), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(0.5, abs=1e-12)


def test_two_curves_of_one_product_count_twice(spark):
    m = [("Loc A", "Apple", 1, 100), ("Loc A", "Apple", 2, 100)]
    c = [stock(1, {0: 1}), stock(2, {0: 1}), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(2.0, abs=1e-12)


def test_score_is_not_normalised(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [stock(1, {0: 1}), flat_demand(100, scale=2.0)]
    assert one(spark, m, c) == pytest.approx(2.0, abs=1e-12)


def test_rising_demand_is_interpolated(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [stock(1, {0: 1, 5040: 0}), (100, "consumption_profile", [0, LAST_MINUTE], [0.0, 1 / 5040], WEEK)]
    assert one(spark, m, c) == pytest.approx(5039 / 20158, abs=1e-12)


def test_no_stock_curve_scores_zero(spark):
    m = [("Loc A", "Apple", 9, 100)]
    c = [flat_demand(100)]
    assert one(spark, m, c) == 0.0


def test_no_demand_curve_gives_no_row(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [stock(1, {0: 1})]
    assert score(spark, m, c) == {}


def test_product_without_curve_leaves_the_count(spark):
    m = [("Loc A", "Apple", 1, 100), ("Loc A", "Pear", 77, 100)]
    c = [stock(1, {0: 1}), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(1.0, abs=1e-12)


def test_missing_stock_value_is_carried_over(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [stock(1, {0: 1, 100: None}), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(1.0, abs=1e-12)


def test_all_missing_stock_counts_as_a_product_never_in_stock(spark):
    m = [("Loc A", "Apple", 1, 100), ("Loc A", "Pear", 2, 100)]
    c = [stock(1, {0: 1}), (2, "inventory", [0, LAST_MINUTE], [None, None], WEEK), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(0.5, abs=1e-12)


def test_missing_demand_value_is_interpolated_over(spark):
    flat = 1 / 10080
    m = [("Loc A", "Apple", 1, 100)]
    c = [stock(1, {0: 1}), (100, "consumption_profile", [0, 9, LAST_MINUTE], [flat, None, flat], WEEK)]
    assert one(spark, m, c) == pytest.approx(1.0, abs=1e-12)


def test_nan_stock_is_missing_not_in_stock(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [(1, "inventory", [0, 5040, LAST_MINUTE], [1.0, float("nan"), 0.0], WEEK), flat_demand(100)]
    # NaN at 5040 is dropped, so stock stays 1 until the last minute.
    assert one(spark, m, c) == pytest.approx(10079 / 10080, abs=1e-12)


def test_unsorted_knots(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [(1, "inventory", [LAST_MINUTE, 5040, 0], [0.0, 0.0, 1.0], WEEK), flat_demand(100)]
    assert one(spark, m, c) == pytest.approx(0.5, abs=1e-12)


def test_curve_type_is_compared_exactly(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [(1, "Inventory", [0, LAST_MINUTE], [5.0, 5.0], WEEK), flat_demand(100)]
    assert one(spark, m, c) == 0.0


def test_null_location_is_not_scored(spark):
    m = [(None, "Apple", 1, 100)]
    c = [stock(1, {0: 1}), flat_demand(100)]
    assert score(spark, m, c) == {}


def quarantined(spark, m, c):
    return {(r.location, r.reason) for r in checks.quarantine_report(menu(spark, m), curves(spark, c)).collect()}


def test_shared_profile_is_set_aside(spark):
    m = [("Loc A", "Apple", 1, 100), ("Loc B", "Apple", 2, 100)]
    c = [stock(1, {0: 1}), stock(2, {0: 1}), flat_demand(100)]
    assert quarantined(spark, m, c) == {("Loc A", "profile_shared"), ("Loc B", "profile_shared")}
    assert score(spark, m, c) == {}


def test_repeated_minute_is_set_aside(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [(1, "inventory", [0, 5, 5, LAST_MINUTE], [1.0, 0.0, 1.0, 1.0], WEEK), flat_demand(100)]
    assert quarantined(spark, m, c) == {("Loc A", "repeated_minute")}


@pytest.mark.parametrize("xs", [[1, LAST_MINUTE], [0, LAST_MINUTE - 1], []])
def test_bad_endpoints_are_set_aside(spark, xs):
    m = [("Loc A", "Apple", 1, 100)]
    c = [(1, "inventory", xs, [1.0] * len(xs), WEEK), flat_demand(100)]
    assert ("Loc A", "endpoint") in quarantined(spark, m, c)


def test_uneven_arrays_are_set_aside(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [(1, "inventory", [0, 10, LAST_MINUTE], [1.0, 1.0], WEEK), flat_demand(100)]
    assert quarantined(spark, m, c) == {("Loc A", "length")}


def test_missing_demand_end_value_is_set_aside(spark):
    m = [("Loc A", "Apple", 1, 100)]
    c = [stock(1, {0: 1}), (100, "consumption_profile", [0, LAST_MINUTE], [None, 0.001], WEEK)]
    assert quarantined(spark, m, c) == {("Loc A", "missing_demand_endpoint")}


def test_duplicate_and_two_profiles(spark):
    m = [("Loc A", "Apple", 1, 100), ("Loc A", "Pear", 2, 101)]
    c = [stock(1, {0: 1}), stock(1, {0: 1}), stock(2, {0: 1}), flat_demand(100), flat_demand(101)]
    reasons = quarantined(spark, m, c)
    assert ("Loc A", "duplicate_curve_id") in reasons
    assert ("Loc A", "two_profiles") in reasons


def test_reused_stock_id_is_set_aside(spark):
    m = [("Loc A", "Apple", 1, 100), ("Loc A", "apple", 1, 100)]
    c = [stock(1, {0: 1}), flat_demand(100)]
    assert quarantined(spark, m, c) == {("Loc A", "inventory_id_reused")}


def test_operators_check_their_inputs(spark):
    good_menu = menu(spark, [("Loc A", "Apple", 1, 100)])
    good_curves = curves(spark, [stock(1, {0: 1}), flat_demand(100)])
    with pytest.raises(TypeError):
        location_week_scores([("Loc A", "Apple", 1, 100)], good_curves)
    with pytest.raises(ValueError, match="inventory_curve_id"):
        location_week_scores(good_menu.drop("inventory_curve_id"), good_curves)
    with pytest.raises(ValueError, match="week_start"):
        location_week_scores(good_menu, good_curves.drop("week_start"))
