"""Reply threads, keyword suggestions and saved datasets on small built rows."""

import pytest
from pyspark.errors import AnalysisException

from postsift.operators.threads import opening_posts
from postsift.operators.keywords import keywords_by_key
from postsift.plans.clean import suggest_keywords
from postsift.plans.saved_datasets import SavedDatasets
from postsift.plans.warehouse import clean_zone
from tests.builders import export_rows, keyword_runs
from tests.helpers import landing_folder


def test_threads_of_any_depth_without_circles(spark):
    chain = [(f"c{i}", f"c{i - 1}") for i in range(1, 101)]
    circle = [("x", "y"), ("y", "z"), ("z", "x"), ("below", "x"), ("self", "self")]
    answers = spark.createDataFrame(chain + circle + [("side", "c50")], "id string, up string")
    found = {r["id"]: (r["root"], r["depth"]) for r in opening_posts(answers).collect()}
    assert found == {f"c{i}": ("c0", i) for i in range(1, 101)} | {"side": ("c0", 51)}
    assert opening_posts(answers.where("up IN ('x', 'y', 'z')")).count() == 0
    assert opening_posts(answers.limit(0)).count() == 0


def test_many_candidates_are_counted_like_few(spark, tmp_dir):
    many = " ".join(f"tag{i}" for i in range(100))
    rows = [{"status_id": "1", "text": "Alpha tag7 b", "hashtags": f"b  {many}"}, {"status_id": "1", "text": "other tag9"},
            {"status_id": "2", "text": "xtag71", "mentions_screen_name": "B"}, {"status_id": "2", "text": "xtag71"},
            {"status_id": "3", "text": None, "hashtags": "Alphabet"}]
    folder = landing_folder(spark, tmp_dir, {"export_rows": export_rows(spark, rows), "keyword_runs": keyword_runs(spark)})
    found = {r.keyword: (r.posts, r.new_posts) for r in suggest_keywords(spark, folder).collect()}
    assert len(found) == 103
    assert {k: v for k, v in found.items() if v[0]} == {
        "b": (1, 0), "tag7": (2, 1), "tag9": (1, 0), "tag71": (1, 1)}


def test_datasets_outlive_their_session_and_build_on_each_other(spark, tmp_dir):
    zone, run = clean_zone(spark, f"{tmp_dir}/clean"), ("dataset", "alpha")

    def write(ids):
        zone.load("posts", spark.createDataFrame([(i, *run) for i in ids], "tweet_id string, source string, search_query string"), [run])
    write("ab")
    first = SavedDatasets(zone)
    first.save("ids", "SELECT tweet_id FROM posts")
    first.save("total", "SELECT count(*) AS n FROM ids")
    write("abc")
    later = SavedDatasets(clean_zone(spark.newSession(), f"{tmp_dir}/clean", "reopened"))
    assert later.ask("SELECT n FROM total").first().n == 3
    later.save("ids", "SELECT tweet_id FROM posts WHERE tweet_id > 'a'")
    assert later.ask(later.history().first().sql).first().n == 2
    with pytest.raises(AnalysisException):
        later.save("ids", "SELECT n FROM total")
    with pytest.raises(ValueError):
        later.save("posts", "SELECT 1")
    assert not {"ids", "total"} & {t.name for t in spark.catalog.listTables()}


def test_keywords_are_found_inside_words(spark):
    # Made-up texts and keywords of many lengths, also beyond the basic plane and across line breaks.
    texts = [("1", "abcabc x 🔥🔥b"), ("1", "  yz\nab "), ("2", "aabbccdd"), ("3", ""), ("4", None)]
    known = ["a", "ab", "abc", "abcab", "abcabc", "abcabcd", "🔥b", "z\na", "bccdd", "B", "yz\nab"]
    rows = spark.createDataFrame(texts, "id string, text string")
    keywords = spark.createDataFrame([(k,) for k in known], "keyword string")
    got = [tuple(r) for r in keywords_by_key(rows, "id", keywords).collect()]
    assert sorted(got) == sorted({(i, k) for i, text in texts for k in known if k in (text or "")})
    assert keywords_by_key(rows, "id", keywords.limit(0)).count() == 0
