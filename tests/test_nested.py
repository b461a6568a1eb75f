from postsift.operators import nested
from tests.builders import api_pages

POST = dict(id="t1", author_id="u1", created_at="2019-05-06T14:17:38.000Z", lang="en", text="hi",
            public_metrics=dict(retweet_count=1, reply_count=2, like_count=3, quote_count=4))


def post(**kw):
    p = dict(POST, entities=None, context_annotations=None)
    p.update(kw)
    return p


def test_pages_with_missing_parts(spark):
    pages = api_pages(spark, [
        dict(data=[post()], includes=None),
        dict(data=[], includes=dict(users=[])),
        dict(data=None, includes=None),
        dict(data=[post(id="t2", public_metrics=None)], includes=None),
    ])
    posts = nested.page_posts(pages, "api", "movie")
    got = sorted((r.tweet_id, r.like_count) for r in nested.api_posts(posts).collect())
    assert got == [("t1", 3), ("t2", None)]
    assert nested.api_mentions(pages, "api", "movie").count() == 0
    assert nested.api_users(pages, "api", "movie").count() == 0


def test_refetched_page_keeps_both_versions(spark):
    p1 = dict(data=[post()], includes=None)
    p2 = dict(data=[post(public_metrics=dict(retweet_count=1, reply_count=2, like_count=9, quote_count=4))],
              includes=None)
    pages = api_pages(spark, [p1, p1, p2])
    posts = nested.api_posts(nested.page_posts(pages, "api", "movie"))
    assert sorted(r.like_count for r in posts.collect()) == [3, 9]


def test_annotation_threshold_is_strict(spark):
    ann = [dict(probability=p, type="Person", normalized_text=f"n{p}") for p in (0.9, 0.91, None)]
    pages = api_pages(spark, [dict(data=[post(entities=dict(mentions=None, annotations=ann,
                                                             urls=None, hashtags=None))], includes=None)])
    got = nested.api_annotations(pages, "api", "movie").collect()
    assert [r.annotation for r in got] == ["n0.91"]


def test_null_display_url_and_tag_are_kept(spark):
    ents = dict(mentions=[dict(id="m1", username=None), dict(id="m2", username="b")],
                annotations=[], urls=[dict(display_url=None)], hashtags=[dict(tag=None), dict(tag="Tag")])
    pages = api_pages(spark, [dict(data=[post(entities=ents)], includes=None)])
    assert [r.display_url for r in nested.api_urls(pages, "api", "movie").collect()] == [None]
    assert sorted((r.tag or "") for r in nested.api_hashtags(pages, "api", "movie").collect()) == ["", "Tag"]
    assert [r.user_id for r in nested.api_mentions(pages, "api", "movie").collect()] == ["m2"]


def test_users_keep_null_description_and_location_tie_break(spark):
    def user(loc, desc=None, tc=5):
        return dict(id="u1", name="n", username="x", description=desc, location=loc,
                    public_metrics=dict(followers_count=1, following_count=1, tweet_count=tc, listed_count=1))
    pages = api_pages(spark, [dict(data=[], includes=dict(users=[user("b"), user("a"), user("z", tc=None)]))])
    got = nested.api_users(pages, "api", "movie").collect()
    assert len(got) == 1 and got[0].location == "a" and got[0].description is None


def test_language_filter_exact(spark):
    df = spark.createDataFrame([("1", "en"), ("2", "EN"), ("3", "und"), ("4", None)],
                               "tweet_id string, language string")
    assert [r.tweet_id for r in nested.filter_language(df, ["en"]).collect()] == ["1"]
    assert nested.filter_language(df, None).count() == 4
