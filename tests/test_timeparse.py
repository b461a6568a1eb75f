from datetime import datetime

from postsift.functions.timeparse import parse_created_at


def test_two_layouts_and_rejections(spark):
    cases = {
        "2023-04-01T10:11:12.987654Z": datetime(2023, 4, 1, 10, 11, 12),
        "2023-04-01T10:11:12.9Z": datetime(2023, 4, 1, 10, 11, 12),
        "2023-04-01T10:11:12.123456789Z": datetime(2023, 4, 1, 10, 11, 12),
        "2019-4-7 1:2:3": datetime(2019, 4, 7, 1, 2, 3),
        "2019-04-01 00:08:10": datetime(2019, 4, 1, 0, 8, 10),
        "2023-04-01T10:11:12Z": None,
        "2023-04-01T10:11:12.1234567891Z": None,
        "2019-02-30 01:02:03": None,
        "2019-04-01 24:00:00": None,
        "2019-04-01 10:11:60": None,
        "2019-004-01 10:11:12": None,
        "Wed Apr 03 21:10:00 +0000 2019": None,
        " 2019-04-01 00:08:10": None,
        "2019-04-01 00:08:10 ": None,
        "2019-04-01 00:08:10\n": None,
        "": None,
        "NaN": None,
        "junk": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r["raw"]: r["t"] for r in df.select("raw", parse_created_at("raw").alias("t")).collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw
    assert got[None] is None
