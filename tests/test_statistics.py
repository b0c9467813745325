import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from orderlens.analytics import delivery
from orderlens.functions.distributions import normal_tail, t_critical
from orderlens.runtime import create_small_dataframe
from orderlens.shop import Shop
from tests import made_up
from tests.support import assert_same_rows


def test_normal_tail_is_accurate_from_center_to_underflow(spark):
    z_scores = [z / 8 for z in range(-80, 297)] + [2.9999999, -2.9999999]
    tails = (
        create_small_dataframe(spark, zip([*z_scores, 37.1, 1e6, None]), "z DOUBLE")
        .select(normal_tail(col("z")))
        .collect()
    )
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores] + [0.0, 0.0]
    assert [tail for tail, in tails[:-1]] == pytest.approx(expected, rel=1e-12, abs=0)
    assert tails[-1] == (None,)


@pytest.mark.parametrize(
    "confidence, known",
    [
        (
            0.95,
            {
                0: None,
                1: 12.706204736,
                4: 2.776445105,
                30: 2.042272456,
                200: 1.971896224,
                1000: 1.962339081,
            },
        ),
        (0.99, {1: 63.656741163, 2: 9.924843201, 10: 3.169272673, 10**12: 2.575829304}),
    ],
)
def test_t_critical_matches_published_tables(spark, confidence, known):
    actual_df = create_small_dataframe(spark, zip(known), "degrees LONG").select(
        "degrees", t_critical(col("degrees"), confidence)
    )
    assert dict(actual_df.collect()) == pytest.approx(known, abs=1e-9)


def run_rank_test(spark, histogram):
    counts_df = create_small_dataframe(
        spark, histogram, "review_score INT, n_on_time LONG, n_delayed LONG"
    )
    return delivery.run_delay_test(counts_df).first()


def test_rank_test_with_ties(spark):
    result = run_rank_test(
        spark, [(1, 0, 2), (2, 0, 1), (3, 1, 1), (4, 2, 0), (5, 2, 0)]
    )
    assert (result.u_statistic, result.z_score, result.p_value) == pytest.approx(
        (19.5, 2.242228, 0.012473), abs=1e-6
    )


@pytest.mark.parametrize(
    "histogram, u", [([], 0), ([(1, 2, 0), (5, 3, 0)], 0), ([(5, 3, 4)], 6)]
)
def test_rank_test_with_empty_cohort_or_zero_variance(spark, histogram, u):
    result = run_rank_test(spark, histogram)
    assert (result.u_statistic, result.z_score, result.p_value) == (u, None, None)


def test_rank_test_is_accurate_with_billions_of_ties(spark):
    n1, n2 = 6 * 10**9 + 1, 2 * 10**9 + 3
    result = run_rank_test(spark, [(1, 1, 3), (5, n1 - 1, n2 - 3)])
    n = n1 + n2
    u = Fraction(3, 2) + (n1 - 1) * (3 + Fraction(n2 - 3, 2))
    variance = Fraction(n1 * n2, 12) * (
        n + 1 - Fraction(sum(t**3 - t for t in (4, n - 4)), n * (n - 1))
    )
    assert result.z_score == pytest.approx(
        float(u - Fraction(n1 * n2 + 1, 2)) / math.sqrt(variance), rel=1e-6
    )


@pytest.fixture(scope="module")
def nine_orders(spark):
    """Return a Shop with one order per business rule, small enough to verify by hand."""

    def make_order(
        order_id, purchased_at, delivered_at, due_at="01-10 00", status="delivered"
    ):
        purchased_at, delivered_at, due_at = (
            ts and datetime.fromisoformat(f"2018-{ts}")
            for ts in (purchased_at, delivered_at, due_at)
        )
        return order_id, None, status, purchased_at, None, None, delivered_at, due_at

    line_items = "o1 p1 100, o1 p3 50, o2 p2 20, o3 p1 30, o4 p1 10, o4 p1 10, o4 p9 99, o5 p9 99, o6 p1 10, o8 p2 40"
    scores_by_order = {
        "o1": [5],
        "o2": [4, 4],
        "o3": [2, 5],
        "o4": [1],
        "o5": [3],
        "o6": [2],
        "o8": [None],
        "o9": [1],
    }
    tables = {
        "shop_orders": [
            make_order("o1", "01-01 23", "01-04 01"),
            make_order("o2", "01-01 00", "01-10 00"),
            make_order("o3", "01-05 10", "01-09 12"),
            make_order("o4", "01-01 08", "01-15 09"),
            make_order("o5", "01-01 08", "01-10 15"),
            make_order("o6", "01-01 08", None),
            make_order("o7", "05-25 08", None, due_at="07-01 00"),
            make_order("o8", "01-01 00", "01-04 00"),
            make_order("o9", "01-01 08", None, status="canceled"),
        ],
        "order_reviews": [
            (None, order_id, score, *[None] * 4)
            for order_id, scores in scores_by_order.items()
            for score in scores
        ],
        "order_items": [
            (order_id, 1, product_id, None, None, Decimal(price), Decimal(price) / 10)
            for order_id, product_id, price in map(str.split, line_items.split(","))
        ],
        "products": [
            ("p1", "livros", 10, 100, 2, 500, 20, 5, 10),
            ("p2", "jogos", 12, 300, 4, 1500, 30, 10, 20),
            ("p3", *[None] * 8),
        ],
        "category_translation": [("livros", "books")],
    }
    return Shop(lambda name: made_up.table(spark, name, tables[name]), date(2018, 6, 1))


def test_delay_flag_uses_as_of_date_defaulting_to_today(nine_orders):
    def get_delayed_order_ids(shop):
        return {row.order_id for row in shop.clean_orders.collect() if row.is_delayed}

    assert get_delayed_order_ids(nine_orders) == {"o4", "o5", "o6"}
    assert get_delayed_order_ids(Shop(nine_orders.table, date(2018, 7, 1))) == {
        "o4",
        "o5",
        "o6",
    }
    assert get_delayed_order_ids(Shop(nine_orders.table)) == {"o4", "o5", "o6", "o7"}


def test_category_falls_back_to_untranslated_name_then_unknown(nine_orders):
    categories = dict(
        nine_orders.clean_products.select("product_id", "product_category").collect()
    )
    assert categories == {"p1": "books", "p2": "jogos", "p3": "unknown"}


def test_features_match_hand_computed_values(nine_orders):
    assert_same_rows(
        nine_orders.features.collect(),
        [
            ("o1", 0, 2, -5, 0, 2, 150.0, 15.0, 250.0, 1.0, 50.0),
            ("o2", 0, 9, 0, 0, 2, 40.0, 4.0, 1500.0, 4.0, 300.0),
            ("o3", 1, 4, 0, 0, 1, 30.0, 3.0, 500.0, 2.0, 100.0),
            ("o3", 0, 4, 0, 0, 1, 30.0, 3.0, 500.0, 2.0, 100.0),
            ("o4", 1, 14, 5, 1, 2, 20.0, 2.0, 500.0, 2.0, 100.0),
            ("o8", 0, 3, -6, 0, 1, 40.0, 4.0, 1500.0, 4.0, 300.0),
        ],
    )


def test_statistics_match_hand_computed_values(nine_orders):
    stats = delivery.review_statistics(nine_orders.review_sample).first()
    assert tuple(stats) == pytest.approx(
        (0.047472, 7.285714, 3.445867, 11.125561, 4.0, 2.0), abs=1e-6
    )
