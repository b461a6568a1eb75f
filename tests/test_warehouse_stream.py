"""The streamed warehouse against a batch load of every run, over stops and batch sizes."""

import pytest
from pyspark.sql import functions as F

from postsift.operators import runs
from postsift.plans import dashboard, jobs
from postsift.plans.corpus import Corpus
from postsift.plans.labelling import label_model
from postsift.plans.warehouse import scan_clean, warehouse
from postsift.streaming import landing_streams as ls
from postsift.streaming.warehouse_stream import CHILDREN, StreamedWarehouse, start_warehouse_load
from tests.helpers import bag
from tests.test_streaming import land_in_parts

TABLES = ["tweets", "users", *CHILDREN]


@pytest.fixture(scope="module")
def batch(spark, small_dir, tmp_path_factory):
    """The corpus, its model and every flat run loaded the usual way."""
    c = Corpus(spark, small_dir)
    model = label_model(c)
    wh = warehouse(spark, str(tmp_path_factory.mktemp("batch")))
    for r in runs.list_runs(c.keyword_runs, "flat"):
        jobs.load_flat_run(wh, c, (r.source, r.search_query), model)
    return c, model, {t: bag(scan_clean(wh, t).collect()) for t in TABLES}


@pytest.mark.parametrize("parts, merge_every", [(1, 64), (5, 2)])
def test_stops_and_batch_sizes_give_the_batch_load(spark, batch, tmp_dir, parts, merge_every):
    c, model, want = batch
    landing = f"{tmp_dir}/landing"
    source = c.landing.path("export_rows")
    pieces = land_in_parts(spark, source, tmp_dir, parts) if parts > 1 else [spark.read.parquet(source)]
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(landing)
        loaded = StreamedWarehouse(spark, f"{tmp_dir}/wh", merge_every)
        start_warehouse_load(ls.read_landing_stream(spark, landing, files_per_batch=1), c.keyword_runs, loaded, model,
                             f"{tmp_dir}/checkpoint").awaitTermination()
    for t in TABLES:
        assert bag(scan_clean(loaded, t).collect()) == want[t], t
    unparsed = c.report_rows.where("created_at IS NOT NULL AND post_time IS NULL").count()
    assert loaded.unparsed_times() == unparsed > 0


def test_replayed_batch_changes_nothing_and_reports_read_the_stream(spark, batch, tmp_dir):
    c, model, _ = batch
    from postsift.streaming.warehouse_stream import facts
    rows = facts(runs.flat_run_rows(c.landing.export_rows.where("status_id LIKE '%7'"), c.keyword_runs)).distinct()
    loaded = StreamedWarehouse(spark, f"{tmp_dir}/wh")
    loaded.merge(rows, 0, model)
    before = bag(loaded.table("tweets").collect())
    loaded.merge(rows, 0, model)
    assert bag(loaded.table("tweets").collect()) == before
    dashboard.refresh(loaded, dashboard.Filters(languages=["en"]), f"{tmp_dir}/reports")
    english = loaded.table("tweets").where(F.col("language") == "en").count()
    assert dashboard.read_report(spark, f"{tmp_dir}/reports", "corpus_summary").first()["posts"] == english > 0
