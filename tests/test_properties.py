"""Properties: picking one row per key matches a brute-force sort and does
not depend on partitioning; de-duplication is idempotent."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postsift.functions.ordering import best_row
from postsift.operators.flat import USER_SNAPSHOT_ORDER

SMALL_INT = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
SMALL_STR = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", "é", "a b"]))
ROW = st.tuples(st.sampled_from(["u1", "u2", "u3"]), SMALL_STR, SMALL_STR, SMALL_STR,
                SMALL_INT, SMALL_INT, SMALL_INT, SMALL_INT)
SCHEMA = ("user_id string, name string, username string, description string, "
          "followers_count int, following_count int, tweet_count int, listed_count int")
COLS = ["user_id", "name", "username", "description", "followers_count", "following_count",
        "tweet_count", "listed_count"]


def brute_best(rows):
    def key(r):
        d = dict(zip(COLS, r))
        out = []
        for name, direction in USER_SNAPSHOT_ORDER:
            v = d[name]
            if v is None:
                out.append((1, 0))
            elif direction == "desc":
                out.append((0, -v))
            else:
                out.append((0, v.encode("utf-8") if isinstance(v, str) else v))
        return out
    best = {}
    for r in sorted(rows, key=key):
        best.setdefault(r[0], r)
    return best


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25))
def test_best_row_matches_sort_and_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.user_id: tuple(r[c] for c in COLS)
           for r in best_row(df, ["user_id"], USER_SNAPSHOT_ORDER).select(*COLS).collect()}
    again = {r.user_id: tuple(r[c] for c in COLS)
             for r in best_row(df.repartition(3), ["user_id"], USER_SNAPSHOT_ORDER).select(*COLS).collect()}
    # Every non-key column is in the order, so rows tying on it are identical.
    assert got == brute_best(rows)
    assert got == again


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=0, max_size=30))
def test_distinct_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = sorted(df.distinct().collect(), key=repr)
    twice = sorted(df.distinct().distinct().repartition(2).collect(), key=repr)
    assert once == twice and len(once) == len(set(rows))
