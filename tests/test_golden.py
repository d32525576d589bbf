"""Hand-computed cases for each rule: curves, sessions, search attributes, ledger, popularity."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankprep.functions.decay import PLD_CURVE, Anchored, Logistic, Piecewise, fixed_rate, policy_weight
from rankprep.functions.search_attrs import active_filters, algorithm, sort_order
from rankprep.operators.ledger import price_bookings
from rankprep.operators.popularity import capped_scores, group_fences, log_scale
from rankprep.sources.tables import FILTER_INPUT, HOTEL_BOOKINGS, LISTED_HOTELS, PARAM


def weights(spark, column_of, ages):
    df = spark.createDataFrame([(float(a) if a is not None else None,) for a in ages], "age double")
    return [r.w for r in df.select(column_of(F.col("age")).alias("w")).collect()]


LOGISTIC = Logistic(((365, 0.9), (730, 0.7), (1825, 0.25)))
PIECEWISE = Piecewise(((90, 0.99), (180, 0.5), (270, 0.5), (365, 0.75), (366, 0.1)))


def test_anchored_floor_curve(spark):
    curve = Anchored(2, 0.5, floor=0.2)
    w1, w10, w2, wneg, wnull = weights(spark, curve.column, [1, 10, 2, -3, None])
    assert 0.70 < w1 < 0.71 and w1 == pytest.approx(0.707107, abs=1e-6)
    assert w10 == pytest.approx(0.2)
    assert w2 == pytest.approx(0.5)
    assert wneg == 1.0
    assert wnull is None


@pytest.mark.parametrize("age,low,high,expected", [
    (0, 0.9999, 1.0, 0.999990), (180, 0.9, 0.9999, 0.999006), (365, 0.89, 0.91, 0.9),
    (500, 0.7, 0.9, 0.845265), (730, 0.69, 0.71, 0.7), (1000, 0.25, 0.7, 0.590851),
    (1825, 0.24, 0.26, 0.25), (2000, 0.0, 0.25, 0.210602)])
def test_logistic_curve(spark, age, low, high, expected):
    (w,) = weights(spark, LOGISTIC.column, [age])
    assert low < w < high
    assert w == pytest.approx(expected, abs=1e-6)


def test_logistic_horizon_freezes_weight(spark):
    curve = Logistic(((365, 0.9), (730, 0.7), (1825, 0.25)), max_age=730)
    w365, w730, w2000 = weights(spark, curve.column, [365, 730, 2000])
    assert w365 == pytest.approx(0.9)
    assert w730 == pytest.approx(0.7) and w2000 == pytest.approx(0.7)


@pytest.mark.parametrize("age,low,high,expected", [
    (0, 0.9999, 1.01, 1.0), (45, 0.99, 1.0, 0.995), (90, 0.98, 0.999, 0.99), (100, 0.5, 0.99, 0.935556),
    (180, 0.49, 0.51, 0.5), (300, 0.5, 0.75, 0.578947), (365, 0.749, 0.751, 0.75), (400, 0.09, 0.11, 0.1)])
def test_piecewise_curve(spark, age, low, high, expected):
    (w,) = weights(spark, PIECEWISE.column, [age])
    assert low < w < high
    assert w == pytest.approx(expected, abs=1e-6)


def test_piecewise_edges(spark):
    w_neg, w_nan = weights(spark, PIECEWISE.column, [-1, float("nan")])
    assert w_neg == 0.0
    assert w_nan is None
    (only,) = weights(spark, Piecewise(((0, 0.4),)).column, [50])
    assert only == pytest.approx(0.4)


def test_named_policies(spark):
    current = weights(spark, lambda a: policy_weight("current", a), [2, 2.9, -10])
    assert current[0] == pytest.approx(0.998002, abs=1e-6) and current[1] == current[0]
    assert current[2] == pytest.approx(1.010050, abs=1e-6)
    (pld,) = weights(spark, lambda a: policy_weight("pld", a), [2])
    assert pld == pytest.approx(0.9)
    (other,) = weights(spark, lambda a: policy_weight("unknown", a), [2])
    assert other == current[0]
    pld_tail = weights(spark, PLD_CURVE.column, [8, 30, -0.5])
    assert pld_tail == [pytest.approx(0.01), pytest.approx(0.01), 0.0]
    (fixed,) = weights(spark, lambda a: fixed_rate(a, 0.001), [693])
    assert fixed == pytest.approx(0.5, abs=1e-3)


@pytest.mark.parametrize("make", [
    lambda: Anchored(0, 0.5), lambda: Anchored(2, 0.0), lambda: Anchored(70000, 0.5),
    lambda: Logistic(((730, 0.7), (365, 0.9))), lambda: Logistic(((365, 1.0),)),
    lambda: Logistic(((365, 0.9),), max_age=10000), lambda: Piecewise(()),
    lambda: Piecewise(((5, 0.5), (5, 0.4)))])
def test_invalid_curve_parameters_are_rejected(make):
    with pytest.raises(ValueError):
        make()


SESSION_ROWS = [
    # search_id, time ms, pid, ranks, expected flag, expected session id
    (1, 0, 0, ["a", "b"], 1, 1),
    (2, 60000, 1, ["c", "a"], 0, 1),
    (3, 1860000, 2, ["d"], 0, 1),
    (4, 3660001, 3, ["e"], 1, 2),
    (5, 3660002, None, ["f"], 1, 3),
    (6, 3700000, 0, ["g"], 1, 5),
    (7, 3700000, 0, ["h"], 1, 5),
]


def session_input(spark, rows):
    schema = "search_id long, vcid string, currentSearchTime long, pid int, ranks array<string>"
    df = spark.createDataFrame([(i, "c1", t, p, r) for i, t, p, r, *_ in rows], schema)
    return (df.withColumn("searchTime", F.timestamp_millis("currentSearchTime").cast("timestamp_ntz"))
            .withColumn("searchDay", F.lit(dt.date(2026, 6, 1))))


def p(key, values):
    """A request parameter: a key and its list of values."""
    return (key, (values,))


def test_search_attributes(spark):
    schema = T.StructType([T.StructField("params", T.ArrayType(PARAM)), T.StructField("fi", FILTER_INPUT),
                           T.StructField("cfg", T.StringType())])
    rows = [
        ([p("q", ["z"]), p("s", ["price", "x"]), p("s", ["rating"])], ([], 0, False), "a_b_c"),
        ([p("q", ["z"])], None, "abc"),
        ([p("s", [])], ([4, 5], None, None), "a_"),
        (None, (None, None, True), None),
        ([p("S", ["upper"]), p("s", None)], ([], None, None), "x__"),
    ]
    df = spark.createDataFrame(rows, schema)
    got = df.select(sort_order(F.col("params")).alias("s"), active_filters(F.col("fi"), FILTER_INPUT).alias("f"),
                    algorithm(F.col("cfg")).alias("a")).collect()
    assert [r.s for r in got] == ["price", None, None, None, None]
    assert [r.f for r in got] == [["maxPrice", "freeCancel"], [], ["stars"], ["freeCancel"], []]
    assert [r.a for r in got] == ["c", "abc", "", None, ""]


LISTED_ID = 123456789012345678
UNLISTED_ID = 999999999999999999


def booking(spark_row_id, vendor, paymode, hotel=UNLISTED_ID, country="India", status="to deliver", nights=3,
            akb=0):
    values = dict(bookingid=spark_row_id, month=202606, day=dt.date(2026, 6, 1),
                  bookingdate=dt.datetime(2026, 6, 1, 10), voyagercityid=1, voyagerhotelid=hotel, flavour="ios",
                  checkin=dt.date(2026, 6, 10), checkout=dt.date(2026, 6, 12), rooms=1, adults=2, children=0,
                  uid=None, email=None, tid="t", status=status, paymode=paymode, vendor=vendor,
                  hotel_country=country, is_akb=akb, room_nights=nights, grand_total=1180.0, netamt=800.0,
                  bookingcharges=26.0, vendor_amount=1100.0, totaltaxcharges=126.0, totaltaxcharges_pah=118.0)
    return tuple(values[f.name] for f in HOTEL_BOOKINGS.fields)


def priced(spark, rows):
    listed = spark.createDataFrame([(str(LISTED_ID)[:15], "trust", dt.date(2025, 1, 1))] * 2, LISTED_HOTELS)
    df = spark.createDataFrame(rows, HOTEL_BOOKINGS)
    return {r.bookingid: r for r in price_bookings(df, listed).collect()}


@pytest.mark.parametrize("vendor,paymode,hotel,supply,final_amt,final_net,margin", [
    ("bkg", 2, UNLISTED_ID, 75.048, 800, 1050, 42.372881),
    ("ihg", 2, UNLISTED_ID, 103.84, 800, 1000, 84.745763),
    ("exp", 2, UNLISTED_ID, 195, 800, 1010, 76.271186),
    ("tbo", 2, UNLISTED_ID, 300, 800, 1000, 84.745763),
    ("trust", 2, LISTED_ID, 300, 800, 950, 127.118644),
    ("trust", 2, UNLISTED_ID, 300, 800, 1000, 84.745763),
    ("InHouse", 1, UNLISTED_ID, 200, 918, 918, 154.237288),
    ("BKG", 5, UNLISTED_ID, 300, 918, 918, 154.237288),
    (None, 5, UNLISTED_ID, 300, 918, 918, 154.237288),
])
def test_ledger_rate_card(spark, vendor, paymode, hotel, supply, final_amt, final_net, margin):
    rows = [booking(1, vendor, paymode, hotel), booking(2, vendor, paymode, hotel, country="Nepal")]
    got = priced(spark, rows)
    dom, intl = got[1], got[2]
    assert dom.supply_margin == pytest.approx(supply)
    assert dom.final_amt == pytest.approx(final_amt)
    assert dom.final_net_amt == pytest.approx(final_net)
    assert dom.margin == pytest.approx(margin, abs=1e-6)
    assert dom.gmv == pytest.approx(1126) and intl.gmv == pytest.approx(1154)
    assert intl.margin == pytest.approx(supply)


@pytest.mark.parametrize("status,confirmed,cancelled", [
    ("to deliver", 3, 0), ("manual", 3, 0), ("hotel reserved", 3, 0), ("cancelled", 0, 3),
    ("partial refund", 0, 3), ("cancel reserved", 3, 3), ("Manual", 0, 0), ("refunded", 0, 0), (None, 0, 0),
    ("to deliver ", 0, 0)])
def test_room_nights_by_status(spark, status, confirmed, cancelled):
    got = priced(spark, [booking(1, "bkg", 2, status=status)])[1]
    assert (got.confirmed_bookings, got.cancelled_bookings) == (confirmed, cancelled)
    if not confirmed:
        assert got.gmv == 0 and got.margin == 0


def test_ledger_nulls_only_where_used(spark):
    row = list(booking(1, "bkg", 2, country=None, akb=None))
    fields = [f.name for f in HOTEL_BOOKINGS.fields]
    row[fields.index("netamt")] = None
    got = priced(spark, [tuple(row)])[1]
    assert got.supply_margin == pytest.approx(75.048)
    assert got.final_amt is None
    assert got.gmv == 0 and got.margin == 0


def test_popularity_fences(spark):
    counts = [("a", 0), ("a", 1), ("a", 3), ("a", 7), ("a", 15), ("a", 65535),
              ("b", 1), ("b", 3), ("b", 7), ("b", None), ("c", 3),
              ("d", 0), ("d", 0), ("d", 0), ("d", 0), ("d", 100), ("e", -1)]
    df = spark.createDataFrame(counts, "city string, n long").withColumn("x", log_scale(F.col("n")))
    fences = {r.city: r for r in group_fences(df, ["city"], "x").collect()}
    assert (fences["a"].q1, fences["a"].q3, fences["a"].cap) == (1.25, 3.75, 7.5)
    assert (fences["b"].q1, fences["b"].q3, fences["b"].cap) == (1.5, 2.5, 3.0)
    assert (fences["c"].q1, fences["c"].q3, fences["c"].cap) == (2.0, 2.0, 2.0)
    assert fences["d"].cap == 0.0
    assert fences["e"].scored == 0 and fences["e"].cap is None
    scores = {}
    for r in capped_scores(df, ["city"], "x", "lg", "norm").collect():
        scores.setdefault(r.city, []).append((r.n, None if r.norm is None else round(r.norm, 6)))
    assert sorted(scores["a"]) == [(0, 0.0), (1, 0.133333), (3, 0.266667), (7, 0.4), (15, 0.533333), (65535, 1.0)]
    assert sorted(scores["b"], key=lambda t: (t[0] is None, t[0])) == [(1, 0.333333), (3, 0.666667), (7, 1.0),
                                                                        (None, None)]
    assert scores["c"] == [(3, 1.0)]
    assert all(norm is None for _, norm in scores["d"])
    assert scores["e"] == [(-1, None)]
