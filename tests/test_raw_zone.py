"""Saved responses: landed whole, twice, and read back with all values unchanged."""

from pyspark.sql import functions as F

from postsift.operators import nested
from postsift.sources import raw_zone
from postsift.sources.landing import Landing
from tests.helpers import bag


def test_pages_read_back_like_the_originals(spark, small_dir, tmp_dir):
    pages = Landing(spark, small_dir).api_pages
    pages.select(F.to_json("payload")).write.text(f"{tmp_dir}/saved")
    saved = raw_zone.read_responses(spark, f"{tmp_dir}/saved")
    for _ in range(2):
        raw_zone.land_responses(saved, f"{tmp_dir}/zone")
    landed = raw_zone.landed_responses(spark, f"{tmp_dir}/zone", pages.schema["payload"].dataType)
    assert landed.count() == 2 * pages.count()
    assert landed.select("payload_hash").distinct().count() == pages.select(F.to_json("payload")).distinct().count()
    twice = pages.union(pages)
    want, got = (bag(nested.api_posts(nested.page_posts(p, "api", "movie")).collect()) for p in (twice, landed))
    assert got == want
    users = twice.select(F.explode("payload.includes.users").alias("u")).where("u IS NOT NULL").select("u.id", "u.description")
    rows = raw_zone.posts_and_users(raw_zone.landed_responses(spark, f"{tmp_dir}/zone"))
    assert bag(rows.where("kind = 'user'").select("id", "text").collect()) == bag(users.collect())


def test_odd_responses(spark, tmp_dir):
    texts = ['{"data": [{"id": "1", "text": " a\\n\\"b\\" \\ud83d\\ude00 ", "extra": [1.50]}, null], "meta": {"next": "x"}}',
             '{"meta":{"next":"x"},"data":[{"extra":[1.50],"text":" a\\n\\"b\\" 😀 ","id":"1"},null]}',
             '{"data": [], "includes": {}}', '{"includes": {"users": [{"id": "7", "description": ""}]}}', "not json", ""]
    spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1).write.text(f"{tmp_dir}/saved")
    raw_zone.land_responses(raw_zone.read_responses(spark, f"{tmp_dir}/saved"), f"{tmp_dir}/zone")
    stored = spark.read.parquet(f"{tmp_dir}/zone")
    assert sorted(r.payload for r in stored.collect()) == sorted(texts[:5])
    hashes = {r.payload: r.payload_hash for r in stored.collect()}
    assert hashes[texts[0]] == hashes[texts[1]] and len(set(hashes.values())) == 4
    rows = raw_zone.posts_and_users(raw_zone.landed_responses(spark, f"{tmp_dir}/zone")).drop("payload_hash")
    post = ("post", "1", None, ' a\n"b" 😀 ')
    assert bag(rows.collect()) == bag([post, post, ("user", "7", None, "")])


def test_one_response_a_file(spark, tmp_path):
    (tmp_path / "page.json").write_text('{\n  "data": [\n    {"id": "5"}\n  ]\n}\n')
    raw_zone.land_responses(raw_zone.read_responses(spark, str(tmp_path / "page.json"), one_per_file=True), f"{tmp_path}/zone")
    rows = raw_zone.posts_and_users(raw_zone.landed_responses(spark, f"{tmp_path}/zone"))
    assert [r.id for r in rows.collect()] == ["5"]
