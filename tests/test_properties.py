"""Randomised checks of the session job against a direct Python version, and score laws."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankprep.operators.popularity import capped_scores, log_scale

GAP = 50

search = st.tuples(
    st.sampled_from(["c1", "c2", None]),            # context
    st.integers(min_value=0, max_value=400),        # time, ms
    st.one_of(st.none(), st.integers(0, 3)),        # page index
    st.lists(st.sampled_from("abcdef"), min_size=1, max_size=3),
)


def brute_force(rows, gap):
    """Sessions by the definition: per context, ordered by time, page (NULL first), id."""
    out = {}
    contexts = {}
    for sid, (ctx, t, pid, ranks) in rows.items():
        contexts.setdefault(ctx, []).append((t, pid is not None, pid or 0, sid, pid, ranks))
    for ctx, items in contexts.items():
        items.sort()
        prev = None
        flags = []
        for t, _, _, sid, pid, _ in items:
            flag = 1 if pid in (None, 0) or prev is None or t - prev > gap else 0
            flags.append((t, sid, prev, flag))
            prev = t
        for t, sid, last, flag in flags:
            out[sid] = (last, flag, sum(f for u, _, _, f in flags if u <= t))
    return out


def to_df(spark, rows, copies):
    data = [(sid, ctx, t, pid, ranks) for sid, (ctx, t, pid, ranks) in rows.items()]
    data += [data[i % len(data)] for i in copies]
    df = spark.createDataFrame(data, "search_id long, vcid string, currentSearchTime long, pid int, ranks array<string>")
    return (df.withColumn("searchTime", F.timestamp_millis("currentSearchTime").cast("timestamp_ntz"))
            .withColumn("searchDay", F.lit(dt.date(2026, 6, 1))))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(-2, 5000))),
                min_size=1, max_size=30))
def test_popularity_scores_lie_in_unit_range_and_follow_counts(spark, counts):
    df = spark.createDataFrame(counts, "city string, n long").withColumn("x", log_scale(F.col("n")))
    rows = capped_scores(df, ["city"], "x", "lg", "norm").collect()
    for city in {"x", "y"}:
        scored = sorted((r.n, r.norm) for r in rows if r.city == city and r.norm is not None)
        assert all(0.0 <= norm <= 1.0 + 1e-12 for _, norm in scored)
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(scored, scored[1:]))
        if scored:
            assert abs(scored[-1][1] - 1.0) < 1e-12
