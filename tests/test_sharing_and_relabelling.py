"""Copies for outsiders, and a new sentiment model for stored posts."""

import pytest

from postsift.plans import sharing
from postsift.plans.jobs import normalize_flat
from postsift.plans.warehouse import clean_zone, scan_clean
from postsift.operators import runs
from tests.builders import export_rows, keyword_runs
from tests.helpers import bag

RUNS = [("dataset", "alpha"), ("dataset", "beta")]


def test_shared_tables_keep_links_but_no_identity(spark, tmp_dir):
    # People, handles and ids are made up for this test.
    rows = export_rows(spark, [
        {"status_id": "1", "user_id": "10", "statuses_count": 1, "name": "Ann", "screen_name": "ann", "description": "I am Ann",
         "location": "@ann", "text": "hi @a_1é and @ me@b", "mentions_user_id": "20 10", "mentions_screen_name": "bob ann"},
        {"status_id": "2", "user_id": "20", "statuses_count": 1, "stream": "s_b", "hashtags": "x", "urls_url": "u"},
        {"status_id": "3", "user_id": None, "text": None}])
    zone = clean_zone(spark, f"{tmp_dir}/clean")
    normalize_flat(zone, runs.flat_run_rows(rows, keyword_runs(spark)), RUNS)

    def copy(name, secret):
        shared = sharing.share(zone, f"{tmp_dir}/{name}", RUNS, secret)
        return {t: scan_clean(shared, t).collect() for t in shared.tables}
    one = copy("one", b"made-up secret")
    assert {t: bag(r) for t, r in one.items()} == {t: bag(r) for t, r in copy("two", b"made-up secret").items()}
    other = copy("three", b"another")
    assert not {r.tweet_id for r in one["posts"]} & {r.tweet_id for r in other["posts"]}
    posts = {r.text: r for r in one["posts"] if r.text}
    ann = posts["hi @useré and @ me@user"]
    bob = next(r for r in one["posts"] if r.search_query == "beta")
    assert [r.user_id for r in one["mentions"]] == [f"{bob.user_id} {ann.user_id}"]
    assert one["mentions"][0].tweet_id == ann.tweet_id and one["hashtags"][0].tweet_id == bob.tweet_id
    assert {r.user_id for r in one["users"]} == {ann.user_id, bob.user_id}
    assert [r.user_id for r in one["posts"]].count(None) == 1 and len({r.tweet_id for r in one["posts"]}) == 3
    assert not sharing.PERSONAL & {c for r in one.values() for c in r[0].asDict()}
    with pytest.raises(ValueError):
        copy("four", b"")


class Loud:
    """A stand-in for a model that calls every post positive."""

    def transform(self, df, tasks):
        return df.selectExpr("*", "'positive' AS sentiment")
