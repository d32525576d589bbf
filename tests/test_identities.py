"""Identifiers are grouped into persons as by following every chain of rows one by one."""

from collections import Counter

from rankprep.plans.identities import linked_identities, visitor_identities
from tests.oracle import duck

ROWS = "tracking string, user string, email string"


def grouped(rows):
    """Persons found by merging groups row after row."""
    leader = {}

    def find(name):
        while leader[name] != name:
            leader[name] = leader[leader[name]]
            name = leader[name]
        return name

    for tracking, user, email in rows:
        names = [f"{kind}:{value}" for kind, value in (("tracking", tracking), ("user", user), ("email", email and email.strip(" ").lower()))
                 if value and value.strip(" ")]
        for name in names:
            leader.setdefault(name, name)
            first, second = sorted((find(names[0]), find(name)))
            leader[second] = first
    sizes = Counter(find(name) for name in leader)
    return {(name, find(name), sizes[find(name)]) for name in leader}


def found(people):
    rows = people.collect()
    assert len({r.identifier for r in rows}) == len(rows)
    return set(map(tuple, rows))


def test_chains_ties_and_blank_values(spark):
    # Made-up visitors: a long chain, one id shared by many, and values that identify nobody.
    chain = [(f"t{i:03}", f"u{i // 2:03}", f"m{(i + 1) // 2:03}@x.org") for i in range(200)]
    shared = [("kiosk", f"guest {i}", None) for i in range(100)]
    odd = [(None, None, None), ("", " ", "  "), ("a", None, " Ann@X.org "), ("A", "", "ann@x.ORG"), ("é", "a", None), ("a ", None, None), ("lone", None, "")]
    rows = chain + shared + odd
    assert found(linked_identities(spark.createDataFrame(rows + rows[:50], ROWS))) == grouped(rows)


def test_no_rows(spark):
    assert linked_identities(spark.createDataFrame([], ROWS)).count() == 0


def test_all_logs(spark, odd_tables):
    rows = duck(odd_tables).sql("""
        SELECT DISTINCT inputData.trackingId, inputData.userId, inputData.email FROM search_log
        UNION SELECT detailsDataLog.trackingID, detailsDataLog.userId, detailsDataLog.email FROM detail_log
        UNION SELECT tid, uid, email FROM hotel_bookings""").fetchall()
    assert found(visitor_identities(spark, odd_tables)) == grouped(rows)
