from pyspark.sql import functions as F

from postsift.operators import flat, runs
from tests.builders import export_rows, keyword_runs


def run_rows(spark, rows):
    return runs.flat_run_rows(export_rows(spark, rows), keyword_runs(spark))


def test_posts_distinct_by_whole_row(spark):
    rows = [
        {"status_id": "1", "text": "same", "favorite_count": 3},
        {"status_id": "1", "text": "same", "favorite_count": 3, "payload_hash": "again"},
        {"status_id": "1", "text": "same", "favorite_count": 4},
        {"status_id": "1", "text": "same", "favorite_count": 3, "stream": "s_b"},
        {"status_id": "2", "text": None, "stream": "unknown_stream"},
    ]
    posts = flat.flat_posts(run_rows(spark, rows))
    got = sorted((r.search_query, r.like_count) for r in posts.collect())
    assert got == [("alpha", 3), ("alpha", 4), ("beta", 3)]
    assert posts.columns == ["tweet_id", "source", "search_query", "user_id", "created_at",
                             "language", "text", "retweet_count", "like_count"]


def test_raw_source_column_is_replaced_by_run(spark):
    posts = flat.flat_posts(run_rows(spark, [{"source": "Chirper for iPhone"}]))
    assert [r.source for r in posts.collect()] == ["dataset"]


def test_user_snapshot_highest_count_then_ties(spark):
    rows = [
        {"user_id": "u1", "statuses_count": 1, "followers_count": 9, "name": "a"},
        {"user_id": "u1", "statuses_count": 2, "followers_count": 5, "name": "c"},
        {"user_id": "u1", "statuses_count": 2, "followers_count": 5, "name": "b"},
        {"user_id": "u1", "statuses_count": 2, "followers_count": None, "name": "a"},
        {"user_id": None, "statuses_count": 7},
        {"user_id": "u2", "statuses_count": None},
        {"user_id": "u3", "statuses_count": 4, "description": None},
    ]
    users = {r.user_id: r for r in flat.flat_users(run_rows(spark, rows)).collect()}
    assert set(users) == {"u1", "u3"}
    assert (users["u1"].tweet_count, users["u1"].followers_count, users["u1"].name) == (2, 5, "b")
    assert users["u3"].description == ""


def test_user_choice_is_repeatable_across_partitionings(spark):
    rows = [{"user_id": "u", "statuses_count": 3, "followers_count": 1, "name": n} for n in "zyxw"]
    df = run_rows(spark, rows)
    a = flat.flat_users(df).collect()
    b = flat.flat_users(df.repartition(3)).collect()
    assert a == b and a[0].name == "w"


def test_mentions_unsplit_and_split(spark):
    rows = [
        {"status_id": "1", "mentions_user_id": "10 20", "mentions_screen_name": "a b"},
        {"status_id": "2", "mentions_user_id": "30", "mentions_screen_name": None},
        {"status_id": "3", "mentions_user_id": "40 50 60", "mentions_screen_name": "d e"},
        {"status_id": "4", "mentions_user_id": "70  80", "mentions_screen_name": "g  h"},
    ]
    df = run_rows(spark, rows)
    unsplit = sorted((r.tweet_id, r.user_id, r.username) for r in flat.flat_mentions(df).collect())
    assert unsplit == [("1", "10 20", "a b"), ("3", "40 50 60", "d e"), ("4", "70  80", "g  h")]
    split = sorted((r.tweet_id, r.user_id, r.username) for r in flat.flat_split_mentions(df).collect())
    assert split == [("1", "10", "a"), ("1", "20", "b"), ("3", "40", "d"), ("3", "50", "e"),
                     ("4", "70", "g"), ("4", "80", "h")]


def test_hashtags_split_on_single_spaces(spark):
    df = run_rows(spark, [{"status_id": "1", "hashtags": "a  b "},
                          {"status_id": "2", "hashtags": "Tag tag Tag"}])
    got = sorted((r.tweet_id, r.tag) for r in flat.flat_hashtags(df).collect())
    assert got == [("1", ""), ("1", "a"), ("1", "b"), ("2", "Tag"), ("2", "tag")]


def test_urls_keep_cell_whole(spark):
    df = run_rows(spark, [{"status_id": "1", "urls_url": "x.example/1 y.example/2"}])
    assert [r.display_url for r in flat.flat_urls(df).collect()] == ["x.example/1 y.example/2"]


def test_keyword_tagging_is_case_sensitive_and_multi(spark):
    rows = [{"status_id": "1", "text": "Alpha and Beta"}, {"status_id": "2", "text": "alpha"},
            {"status_id": "3", "text": "Alphabet"}, {"status_id": "4", "text": None}]
    tagged = runs.tag_keyword_runs(export_rows(spark, rows).where(F.col("text").isNotNull()),
                                   runs.keyword_runs_of(keyword_runs(spark)))
    got = sorted((r.status_id, r.search_query) for r in tagged.collect())
    assert got == [("1", "alpha"), ("1", "beta"), ("3", "alpha")]


def test_two_runs_with_one_keyword_both_get_its_rows(spark):
    both = [runs.Run("s", "dataset", name, "Alpha", None, "flat") for name in ("first", "second")]
    rows = export_rows(spark, [{"text": "on Alpha"}, {"text": "alpha"}, {"text": None}])
    got = sorted((r.search_query, r.text) for r in runs.tag_keyword_runs(rows, both).collect())
    assert got == [("first", "on Alpha"), ("second", "on Alpha")]
    assert runs.tag_keyword_runs(rows, []).count() == 0
