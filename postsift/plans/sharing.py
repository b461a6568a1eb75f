"""A copy of the clean tables for outsiders: no names, handles or real ids, but all links between tables."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postsift.operators import runs
from postsift.operators.pseudonyms import tokens, without_handles
from postsift.plans.corpus import Corpus
from postsift.plans.jobs import FLAT_TABLES, normalize_flat
from postsift.plans.warehouse import CLEAN_TABLES, Run, TableSet, clean_zone, scan_clean
from postsift.session import scratch_dir

# Profile text that people write themselves; a location can hold a name or handle, too.
PERSONAL = {"name", "username", "description", "location"}
SHARED_TABLES = {t: [c for c in CLEAN_TABLES[t] if c[0] not in PERSONAL] for t in FLAT_TABLES}


def share(zone: TableSet, location: str, run_list: Sequence[Run], secret: bytes) -> TableSet:
    """Write the runs' clean tables to ``location`` with tokens for ids, and without ``PERSONAL`` columns.

    The same secret gives the same tokens in every copy. It is stored nowhere.
    """
    copy, token = TableSet(zone.spark, location, SHARED_TABLES).create(), tokens(secret)
    for table in SHARED_TABLES:
        rows = scan_clean(zone, table, run_list)
        hidden = {c: token(c) for c in ("tweet_id", "user_id") if c in rows.columns}
        if table == "posts":
            hidden["text"] = without_handles("text")
        copy.load(table, rows.withColumns(hidden), run_list)
    return copy


def pseudonymize_star(spark: SparkSession, data_dir: str, secret: bytes | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Normalise every flat run and share it; returns the copied posts.

    Without a ``secret``, a random one is used once, so nobody can link two copies.
    """
    c, work = Corpus(spark, data_dir), work_dir or scratch_dir(spark, "sharing")
    zone = clean_zone(spark, f"{work}/clean")
    run_list = [(r.source, r.search_query) for r in runs.list_runs(c.keyword_runs, "flat")]
    normalize_flat(zone, c.flat_run_rows, run_list)
    posts = share(zone, f"{work}/shared", run_list, secret or secrets.token_bytes(32)).table("posts")
    return posts.selectExpr("tweet_id AS post", "user_id AS author", "source", "search_query", "created_at",
                            "language", "text", "retweet_count", "like_count")
