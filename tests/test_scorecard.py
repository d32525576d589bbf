from rankprep.plans.scorecard import merged


def test_a_hotel_known_to_one_source_appears_once(spark):
    part = lambda column, *rows: spark.createDataFrame(list(rows), f"vcid string, vhid string, {column}")
    got = merged([part("impressions long", ("c", "a", 5), ("d", "a", 1), (None, "a", 9)), part("views long", ("c", "b", 2), ("c", None, 3)),
                  part("bookings long, confirmed_nights long", ("c", "a", 1, 2)), part("gmv double", ("c", "a", -3.5)),
                  part("stays_norm double", ("c", "z", None), ("c ", "a", 0.5)), part("nights_norm double", ("c", "a", 0.0)),
                  part("recency_norm double", ("c", "a", 1.0))]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("c", "a", 5, 0, 1, 2, -3.5, None, 0.0, 1.0), ("d", "a", 1, 0, 0, 0, None, None, None, None),
        ("c", "b", 0, 2, 0, 0, None, None, None, None), ("c", "z", 0, 0, 0, 0, None, None, None, None),
        ("c ", "a", 0, 0, 0, 0, None, 0.5, None, None)], key=str)
