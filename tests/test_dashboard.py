"""Dashboard reports over a warehouse: every filter, against plain Python on built rows."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from postsift.operators import measures
from postsift.plans import dashboard, jobs
from postsift.plans.dashboard import Filters
from postsift.plans.warehouse import warehouse

A, B = ("dataset", "alpha"), ("dataset", "beta")


def at(day, hour=12):
    return datetime(2019, 4, day, hour, tzinfo=timezone.utc)


# tweet_id, user_id, created_at, language, text, like_count, sentiment, run (all made up for the tests)
POSTS = [
    ("p1", "u1", at(1), "en", "one", 5, "positive", A), ("p1", "u1", at(1), "en", "one", 9, "positive", A),
    ("p1", "u1", at(1), "en", "one", 9, "positive", B), ("p2", "u2", at(1, 23), "es", "dos", 3, "negative", A),
    ("p3", None, at(2, 0), "en", "three", None, "neutral", A), ("p4", "u3", None, "en", "four", 8, "negative", B),
    ("p5", "u3", at(3), None, None, 1, None, B), ("p6", "u2", at(3), "en", "six", 2, "negative", B),
]
USERS = [("u1", "a", 10, 5, A), ("u1", "b", 12, 7, B), ("u2", "c", None, 1, A), ("u2", "c", None, 1, B),
         ("u3", "d", 99, 2, B), ("u9", "e", 500, 2, B)]
TAGS = [("p1", "x", A), ("p1", "x", B), ("p1", "", A), ("p2", "y", A), ("p6", "x", B)]
MENTIONS = [("p1", "u2 u9", "c e", A), ("p1", "u2 u9", "c e", B), ("p6", "u6", "f", B)]

FILTERS = [Filters(), Filters(runs=[A]), Filters(languages=["es", "en"], end="2019-04-02 00:00:00"),
           Filters(start="2019-04-02 00:00:00"), Filters([B], ["en"], "2019-04-01 00:00:00", "2019-04-03 12:00:01"), Filters(languages=["xx"])]


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    made = warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))

    def load(table, columns, rows):
        flat = [(*r[:-1], *r[-1]) for r in rows]
        made.load(table, spark.createDataFrame(flat, columns + ", source string, search_query string"), [A, B])
    load("tweets", "tweet_id string, user_id string, created_at timestamp, language string, text string, "
                   "like_count int, sentiment string", POSTS)
    load("users", "user_id string, username string, followers_count int, tweet_count int", USERS)
    load("hashtags", "tweet_id string, tag string", TAGS)
    load("mentions", "tweet_id string, user_id string, username string", MENTIONS)
    return made


def passes(post, f):
    _, _, time, language, *_, run = post
    return ((f.runs is None or run in f.runs) and (f.languages is None or language in f.languages)
            and (f.start is None or time is not None and f"{time:%F %T}" >= f.start)
            and (f.end is None or time is not None and f"{time:%F %T}" < f.end))


@pytest.mark.parametrize("f", FILTERS)
def test_reports_follow_the_filters(spark, wh, tmp_dir, f):
    out = f"{tmp_dir}/reports"
    dashboard.refresh(wh, f, out)
    rows = {name: [tuple(r) for r in dashboard.read_report(spark, out, name).collect()] for name in dashboard.REPORTS}
    posts = [p for p in POSTS if passes(p, f)]
    timed = [p for p in posts if p[2]]
    days = {}
    for p in timed:
        days.setdefault(p[2].date(), []).append(p)
    assert sorted(rows["daily_overview"]) == sorted(
        (day, len(own), len({p[1] for p in own} - {None}), *(sum(p[6] == s for p in own) for s in ("positive", "neutral", "negative")))
        for day, own in days.items())
    assert rows["corpus_summary"][0][0] == len(posts)
    assert sum(n for _, n in rows["volume_by_hour"]) == sum(n for _, n in rows["volume_by_day"]) == len(timed)
    assert rows["sentiment_totals"] == [tuple(sum(p[6] == s for p in posts) for s in ("positive", "neutral", "negative"))]
    ids, authors = {p[0] for p in posts}, {p[1] for p in posts}
    runs = f.runs or [A, B]
    best = {}
    for user, name, followers, count, run in USERS:
        if run in runs and user in authors:
            best[user] = max(best.get(user, (-1,)), (count, followers, name), key=lambda b: b[0])
    order = sorted(best, key=lambda u: (best[u][1] is None, -(best[u][1] or 0), u))
    assert [(r[1], r[2]) for r in sorted(rows["top_users"])] == [(u, best[u][2]) for u in order]
    tags = Counter(tag for post, tag in {(t[0], t[1]) for t in TAGS if t[2] in runs and t[0] in ids and t[1]})
    assert {r[1]: r[2] for r in rows["top_hashtags"]} == tags
    likes = {i: max((p[5] or 0 for p in posts if p[0] == i)) for i in ids}
    texts = {p[0]: p[4] for p in posts}
    assert [(r[1], r[3], r[5]) for r in sorted(rows["top_posts"])] == [
        (i, likes[i], texts[i]) for i in sorted(ids, key=lambda i: (-likes[i], i))]
    edges = {(p[1], to, likes[p[0]]) for p in posts for m in MENTIONS
             if m[0] == p[0] and m[3] in runs and p[1] for to in m[1].split()}
    assert {r[:3] for r in rows["mention_graph_edges"]} == edges


def test_second_refresh_needs_a_new_folder(wh, tmp_dir):
    dashboard.refresh(wh, Filters(runs=[A]), f"{tmp_dir}/once")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        dashboard.refresh(wh, Filters(runs=[A]), f"{tmp_dir}/once")


def test_no_join_that_grows_with_the_posts_is_broadcast(spark, wh, monkeypatch):
    """However small the files are, so that the driver never gathers ids or labels of all posts."""
    class Model:
        labels = {"entity": ["person"]}

        def transform(self, rows, text_col="text", tasks=None, score_tasks=()):
            return rows.select("*", *(F.lit("person").alias(t) for t in tasks), *(F.lit(0.9).alias(f"{t}_score") for t in score_tasks))
    planned = [jobs.labelled_posts(wh.table("tweets").select("tweet_id", "text", "created_at"), Model())]
    real = dashboard.stored
    monkeypatch.setattr(dashboard, "stored", lambda df, purpose: planned.append(df) or real(df, purpose))
    s = dashboard.filtered_star(wh, Filters())
    planned += [measures.stats_by_sentiment(s.posts, s.users), dashboard.mention_edges(s)]
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in planned]
    assert sum("SortMergeJoin" in plan for plan in plans) == 9
    assert not [plan for plan in plans if "Broadcast" in plan]
