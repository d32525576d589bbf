"""The approximate roll-ups stay within their error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from rankprep.plans import details, popularity, search_stats
from rankprep.plans.popularity import scored_stays_input
from rankprep.sources.tables import read_table
from tests.oracle import tables_dir


def rank_value(sorted_values, rank):
    return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]


def within_rank_band(value, values, p):
    values = sorted(values)
    n = len(values)
    e = 0.01 * n + 1
    lo, hi = rank_value(values, math.floor(p * n - e)), rank_value(values, math.ceil(p * n + e))
    return lo <= value <= hi


def test_city_searchers_estimate_within_five_percent(spark):
    base = tables_dir("sf0.01")
    est = {(r.vcid, r.searchDay): r for r in search_stats.approx_city_searchers(spark, base).collect()}
    exact = {(r.vcid, r.searchDay): r for r in search_stats.city_daily_search_volume(spark, base).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k].searches == exact[k].searches
               and abs(est[k].trackers_est - exact[k].trackers) <= 0.05 * exact[k].trackers for k in exact)


def test_hotel_viewers_estimate_within_five_percent(spark, odd_tables):
    est = {(r.vcid, r.vhid): r for r in details.approx_hotel_viewers(spark, odd_tables).collect()}
    exact = {(r.vcid, r.vhid): r for r in details.hotel_detail_views(spark, odd_tables).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k].views == exact[k].views and abs(est[k].viewers_est - exact[k].trackers) <= 0.05 * exact[k].trackers
               for k in exact)


def test_popularity_quartiles_within_rank_band(spark, odd_tables):
    xs = {}
    for r in scored_stays_input(read_table(spark, odd_tables, "confirmed_stays")).collect():
        if r._x is not None:
            xs.setdefault(r.voyagercityid, []).append(r._x)
    for r in popularity.approx_popularity_quartiles(spark, odd_tables).collect():
        values = xs.get(r.voyagercityid, [])
        assert r.scored == len(values)
        if values:
            assert r.max_log2 == max(values)
            assert within_rank_band(r.q1_est, values, 0.25) and within_rank_band(r.q3_est, values, 0.75)
            assert r.cap_est == min(r.q3_est + 1.5 * (r.q3_est - r.q1_est), r.max_log2)


def test_session_depth_quantiles_within_rank_band(spark, odd_tables):
    pages = {}
    for r in search_stats.session_pages(spark, odd_tables).select("vcid", "pages").collect():
        pages.setdefault(r.vcid, []).append(r.pages)
    for r in search_stats.approx_session_depth_quantiles(spark, odd_tables).collect():
        values = pages[r.vcid]
        assert r.sessions == len(values)
        assert within_rank_band(r.median_pages, values, 0.5) and within_rank_band(r.p90_pages, values, 0.9)
        assert 1 <= r.median_pages <= r.p90_pages


def test_top_hotel_impressions_cover_the_clear_leaders(spark, odd_tables):
    exact = {}
    for r in search_stats.hotel_impressions(spark, odd_tables).collect():
        exact.setdefault(r.vcid, {})[r.hotel] = r.impressions
    listed = {}
    for r in search_stats.approx_top_hotel_impressions(spark, odd_tables).collect():
        listed.setdefault(r.vcid, {})[r.hotel] = r.impressions_est
    for city, counts in exact.items():
        e = 0.01 * sum(counts.values())
        got = listed[city]
        assert len(got) == min(20, len(counts))
        assert all(abs(got[h] - counts[h]) <= e for h in got)
        if len(counts) > 20:
            twentieth = sorted(counts.values(), reverse=True)[19]
            assert all(h in got for h, n in counts.items() if n > twentieth + 2 * e)


def test_share_columns_add_up(spark, odd_tables):
    shares = search_stats.sort_order_usage(spark, odd_tables).groupBy("vcid").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)
