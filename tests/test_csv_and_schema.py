from postsift.sources import csv_files
from postsift.sources.schema_catalog import discover_schema
from tests.helpers import bag


def test_csv_round_trip_keeps_awkward_text(spark, tmp_dir):
    # Made-up values exercising quoting: commas, quotes, line breaks, tabs, spaces, emoji.
    rows = [("1", 'say "hi", then\nleave', 3), ("2", "\ttabbed  ", None), ("3", "😀🔥", 0),
            ("4", None, 1), ("5", "Ünïcödé ,;", 2)]
    df = spark.createDataFrame(rows, "id string, text string, n int")
    csv_files.write_csv(df, f"{tmp_dir}/out")
    back = csv_files.read_csv(spark, f"{tmp_dir}/out", df.schema)
    assert bag(back.collect()) == bag(rows)


def test_flat_export_reader_declared_schema(spark, tmp_dir):
    header = ",".join(f.name for f in csv_files.FLAT_EXPORT_SCHEMA.fields)
    values = ['"1"', '"u"', '"2019-04-01 00:00:00"', "en", '"a, ""quoted""\ntext"'] + [""] * 31
    values[9] = "5"
    values[7] = "true"
    with open(f"{tmp_dir}/export.csv", "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(values) + "\n")
    row = csv_files.read_flat_csv(spark, f"{tmp_dir}/export.csv").collect()[0]
    assert row.text == 'a, "quoted"\ntext' and row.retweet_count == 5 and row.is_retweet is True
    assert row.quoted_verified is None


def test_discover_schema_paths(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/api_pages.parquet")
    rows = {(r.path, r.type) for r in discover_schema(spark, {"api_pages": df}).collect()}
    assert ("payload.data[].entities.mentions[].id", "string") in rows
    assert ("payload.data[].edit_history_tweet_ids[]", "string") in rows
    assert ("emitted_at", "timestamp") in rows
    assert ("payload.data[].entities.annotations[].probability", "double") in rows


def test_land_records_hash_identifies_identical_payloads(spark):
    from postsift.sources.landing import land_records, unwrap_payload

    records = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b")], "id string, text string")
    landed = land_records(records).collect()
    hashes = [r.payload_hash for r in landed]
    assert len(set(hashes)) == 2 and all(len(h) == 64 for h in hashes)
    flat = unwrap_payload(land_records(records))
    assert sorted(flat.columns) == ["emitted_at", "id", "payload_hash", "text"]


def test_read_saved_pages_json(spark, tmp_dir):
    from postsift.sources.landing import read_search_pages

    # Made-up saved search responses, one JSON document per line.
    lines = ['{"id": "1", "text": "hi", "edit_history_tweet_ids": ["1"]}',
             '{"id": "2", "text": "yo, \\"quoted\\"", "edit_history_tweet_ids": ["0", "2"]}']
    with open(f"{tmp_dir}/pages.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    df = read_search_pages(spark, f"{tmp_dir}/pages.json",
                           "id string, text string, edit_history_tweet_ids array<string>")
    rows = sorted(df.collect())
    assert rows[1].text == 'yo, "quoted"' and rows[1].edit_history_tweet_ids == ["0", "2"]
