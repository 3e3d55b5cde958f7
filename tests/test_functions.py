import math

import pytest
from pyspark.sql.functions import (
    array,
    avg,
    col,
    corr,
    explode,
    length,
    lit,
    to_json,
    var_pop,
)

from rakewell.functions import nested, recoding, scalars, statistics
from rakewell.functions.randomness import deterministic_uniform
from tests import brute_force


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(values, expression, data_type="double"):
        df = spark.range(1).select(
            explode(array(*[lit(value).cast(data_type) for value in values])).alias("x")
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_sigmoid_saturates_without_overflow(evaluate):
    assert evaluate([-1000, 0, 1000, None], scalars.sigmoid("x")) == [0, 0.5, 1, None]


def test_clamp_preserves_null(evaluate):
    assert evaluate([0, 3, 9, None], scalars.clamp("x", 1, 5)) == [1, 3, 5, None]
    assert evaluate([-1, 9], scalars.clamp("x", low=0)) == [0, 9]


def test_rounding(evaluate):
    assert evaluate([0.5, 1.5, 2.5], scalars.round_even("x")) == [0, 2, 2]
    assert evaluate([100 * 0.28, 28.00001], scalars.round_up("x")) == [28, 29]


def test_only_finite_positive_weights_are_usable(evaluate):
    usable = evaluate(
        [0.1, 0, -1, math.nan, math.inf, None], scalars.is_usable_weight("x")
    )
    assert usable == [True, False, False, False, False, None]


@pytest.mark.parametrize(
    ("style", "value", "text"),
    [
        ("percent", 0.075, "7.5%"),
        ("points", 0.014, "+1.4pp"),
        ("thousands", 1200, "1,200"),
        ("decimal", -0.12, "-0.120"),
        ("scientific", 2.7e-9, "2.7e-09"),
    ],
)
def test_format_value(evaluate, style, value, text):
    assert evaluate([value, None], scalars.format_value("x", style)) == [
        text,
        "undefined",
    ]


def test_ordinal_bin_assigns_boundary_values_to_lower_bin(evaluate):
    bin_expr = recoding.ordinal_bin("x", [0.18, 0.38, 0.58, 0.78], "abcde")
    assert evaluate([0.18, 0.1801, 0.78, 0.79, math.nan, None], bin_expr) == [
        "a",
        "b",
        "d",
        "e",
        None,
        None,
    ]
    with pytest.raises(ValueError, match="one more label"):
        recoding.ordinal_bin("x", [0.5], ["only"])


def test_rating_scale_clamps_and_rounds_to_even(evaluate):
    assert evaluate(
        [-3, 0.5, math.inf, math.nan], recoding.rating_scale("x", 3, 1)
    ) == [1, 2, 5, None]


def test_map_lookup_falls_back_to_default(evaluate):
    assert evaluate(
        ["é", "e", None], nested.map_lookup({"é": 2.5}, "x", 1.0), "string"
    ) == [2.5, 1, 1]


def test_collected_arrays_and_maps_follow_sort_order(evaluate):
    assert evaluate(
        [1, 3, None, 2], nested.collect_sorted_array(col("x"), -col("x"))
    ) == [[3, 2, 1]]
    as_json = to_json(nested.collect_ordered_map("x", length("x"), length("x")))
    assert evaluate(["aaa", "z", "mm"], as_json, "string") == ['{"z":1,"mm":2,"aaa":3}']


def test_effective_n_and_margin_of_error_for_typical_wave(spark):
    eff_n = statistics.effective_n(lit(1200), lit(1.632))
    actual = (
        spark.range(1)
        .select(eff_n, statistics.margin_of_error(lit(0.32), eff_n))
        .first()
    )
    assert tuple(actual) == pytest.approx((735.3, 0.0337), abs=5e-5)


def test_p_values_match_exact_series(spark):
    cases = [
        (r, n)
        for r in (0.0, 1e-4, -0.01, 0.2, -0.7, 0.999999)
        for n in (3, 4, 5, 12, 101, 1200, 200_000)
    ]
    p_values = spark.createDataFrame(cases, "r double, n long").select(
        statistics.correlation_p_value("r", col("n") - 2)
    )
    expected = [brute_force.t_test(r, n)[1] for r, n in cases]
    assert [row[0] for row in p_values.collect()] == pytest.approx(expected, abs=1e-10)


def test_large_sample_p_values_match_normal_approximation(evaluate):
    p_values = evaluate(
        [1.96e-6, 8e-6], statistics.correlation_p_value("x", lit(10**12))
    )
    assert p_values == pytest.approx(
        [math.erfc(z / math.sqrt(2)) for z in (1.96, 8)], rel=1e-6, abs=0
    )


def test_draws_are_uniform_and_independent_across_streams_and_seeds(spark):
    a = deterministic_uniform("a", ["id"], 1)
    b = deterministic_uniform("b", ["id"], 1)
    c = deterministic_uniform("a", ["id"], 2)
    moments = (
        spark.range(100_000)
        .select(avg(a), var_pop(a), corr(a, b), corr(a, c), corr(a, "id"))
        .first()
    )
    assert tuple(moments) == pytest.approx((1 / 2, 1 / 12, 0, 0, 0), abs=0.012)
