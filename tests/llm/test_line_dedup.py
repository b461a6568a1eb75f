"""Site-relative line de-duplication on small built sites."""

from pyspark.sql import functions as F

from postsift.llm import line_dedup

SCHEMA = "page_id long, site string, text string, line string, pages long"


def test_drops_only_what_a_site_repeats(spark):
    rows = [(i, "big", f"Menu \nown {i}\n\nown {i}\n  Footer", "x", 1) for i in range(20)]
    rows += [(100 + i, "other", f"Menu\nown {100 + i}", "x", 1) for i in range(4)]
    rows += [(200 + i, None, f"Bar\ntext {i}", None, None) for i in range(6)]
    rows += [(300, "big", None, "x", 1), (301, "big", "", "x", 1), (302, "big", "Menu", "x", 1)]
    pages = spark.createDataFrame(rows, SCHEMA)
    out = line_dedup.drop_boilerplate(pages, "site", "text", max_ratio=0.5, min_pages=5)
    assert out.columns == pages.columns + ["lines_dropped"]
    got = {r.page_id: (r.text, r.lines_dropped) for r in out.collect()}
    assert len(got) == len(rows)
    assert got[3] == ("own 3\n\nown 3", 2)
    assert got[101] == ("Menu\nown 101", 0)
    assert got[202] == ("text 2", 1)
    assert got[300] == (None, 0) and got[301] == ("", 0) and got[302] == ("", 1)
    assert line_dedup.drop_boilerplate(pages.limit(0), "site", "text").count() == 0


def test_ratio_counts_a_page_once(spark):
    rows = [(i, "s", "again\n" * 50 if i < 5 else f"t {i}", "x", 1) for i in range(50)]
    out = line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), "site", "text", 0.1, 5)
    assert out.agg(F.sum("lines_dropped")).first()[0] == 0


def test_page_text_and_host(spark):
    html = "<html><style>p{}</style><p>One <b>two</b></p><!-- no --><script>x<y</script>\n <li>three</li>"
    row = spark.createDataFrame([(html, "https://User@Www.A.example:80/x?y#z", "nothing")], "h string, u string, v string")
    got = row.select(line_dedup.visible_text(F.col("h")), line_dedup.site_of(F.col("u")),
                     line_dedup.site_of(F.col("v"))).first()
    assert tuple(got) == ("One\ntwo\nthree", "www.a.example", None)
