"""End-to-end jobs: normalise landings into the clean zone, label posts
and load runs into the warehouse.

Each job is one Spark application step. Relations are derived from the
landed tables with column pruning (each relation reads only its columns)
and written partitioned by run; row counts are observed during writes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postsift.functions.timeparse import parse_created_at
from postsift.operators import flat, nested, runs
from postsift.operators.classify import LabelModel, label_entities
from postsift.plans.corpus import Corpus
from postsift.plans.labelling import label_model
from postsift.plans.warehouse import TableSet, clean_zone, counts_frame, warehouse
from postsift.schemas import LABEL_SETS, RUN_COLUMNS
from postsift.session import scratch_dir, spread, stored

log = logging.getLogger(__name__)

Run = tuple[str, str]

FLAT_TABLES = ("posts", "users", "mentions", "urls", "hashtags")
API_TABLES = ("posts", "users", "mentions", "annotations", "context_annotations", "urls", "hashtags")
POST_OUTPUT = ["tweet_id", "source", "search_query", "user_id", "created_at", "language", "text",
               "retweet_count", "reply_count", "like_count", "quote_count", *LABEL_SETS]


# -- normalisation -------------------------------------------------------------

def normalize_flat(zone: TableSet, run_rows: DataFrame, run_list: Sequence[Run],
                   mode: str = "overwrite") -> DataFrame:
    """Write the five clean relations of every run in ``run_list``."""
    relations = {
        "posts": flat.flat_posts(run_rows),
        "users": flat.flat_users(run_rows),
        "mentions": flat.flat_mentions(run_rows),
        "urls": flat.flat_urls(run_rows),
        "hashtags": flat.flat_hashtags(run_rows),
    }
    counts = {t: zone.load(t, df, run_list, mode) for t, df in relations.items()}
    return counts_frame(zone.spark, counts)


def normalize_nested(zone: TableSet, pages: DataFrame, run: runs.Run,
                     mode: str = "overwrite") -> DataFrame:
    """Write the seven clean relations of the API run."""
    posts = nested.page_posts(pages, run.source, run.search_query)
    relations = {
        "posts": nested.api_posts(posts),
        "users": nested.api_users(pages, run.source, run.search_query),
        "mentions": nested.api_mentions(pages, run.source, run.search_query),
        "annotations": nested.api_annotations(pages, run.source, run.search_query),
        "context_annotations": nested.api_context_annotations(pages, run.source, run.search_query),
        "urls": nested.api_urls(pages, run.source, run.search_query),
        "hashtags": nested.api_hashtags(pages, run.source, run.search_query),
    }
    key = [(run.source, run.search_query)]
    counts = {t: zone.load(t, df, key, mode) for t, df in relations.items()}
    return counts_frame(zone.spark, counts)


def normalize_flat_export(spark: SparkSession, data_dir: str, zone_dir: str | None = None) -> DataFrame:
    """Normalise every flat run into a clean zone; rows written per run and table."""
    c = Corpus(spark, data_dir)
    zone = clean_zone(spark, zone_dir or scratch_dir(spark, "clean"))
    run_list = [(r.source, r.search_query) for r in runs.list_runs(c.keyword_runs, "flat")]
    return normalize_flat(zone, c.flat_run_rows, run_list)


def normalize_api_pages(spark: SparkSession, data_dir: str, zone_dir: str | None = None) -> DataFrame:
    """Normalise the response pages of the API run into a clean zone."""
    c = Corpus(spark, data_dir)
    zone = clean_zone(spark, zone_dir or scratch_dir(spark, "clean"))
    return normalize_nested(zone, c.landing.api_pages, c.api_run)


# -- loading -----------------------------------------------------------------

def labelled_posts(posts: DataFrame, model: LabelModel | None, observation: Observation | None = None) -> DataFrame:
    """Warehouse post rows: parsed time, four labels (null iff text is null, or all without a model).

    Each different text is labelled once, however many rows and runs hold it, and
    its labels are joined back by the text's digest. Labels grow with the posts, so
    they are merged and never broadcast.
    """
    out = posts.withColumn("created_raw", F.col("created_at"))
    if model is not None:
        digest = F.sha2("text", 256).alias("text_digest")
        texts = stored(posts.where("text IS NOT NULL").select("text").distinct().select(digest, "text"), "texts")
        labels = model.transform(texts, tasks=[t for t in LABEL_SETS if t != "entity"]).drop("text").join(
            label_entities(model, texts, key="text_digest").hint("merge"), "text_digest")
        out = out.select("*", digest).join(labels.hint("merge"), "text_digest", "left").drop("text_digest")
    out = out.withColumn("created_at", parse_created_at("created_raw"))
    if observation is not None:
        out = out.observe(observation,
                          F.count_if(F.col("created_raw").isNotNull() & F.col("created_at").isNull())
                          .alias("unparsed_created_at"),
                          F.count(F.lit(1)).alias("posts"))
    return out.drop("created_raw")


def load_flat_runs(wh: TableSet, corpus: Corpus, run_list: Sequence[Run], model: LabelModel | None,
                   mode: str = "overwrite") -> dict[str, dict[Run, int]]:
    """Label the posts of flat runs and load them with authors and children, all runs together.

    Authors are the cross-run users who wrote a post of the run; children are the
    distinct mentions, links and hashtags of any run whose post is a post of the
    run, all kept (several per post).
    """
    chosen = F.lit(False)
    for source, search_query in run_list:
        chosen = chosen | ((F.col("source") == source) & (F.col("search_query") == search_query))
    obs = Observation("parse_flat")
    counts = {"posts": wh.load("tweets", labelled_posts(corpus.flat_posts.where(chosen), model, obs), run_list, mode)}
    log.info("runs %s: %s", run_list, obs.get)
    rows = corpus.flat_run_rows.where(chosen)
    authors = rows.where("user_id IS NOT NULL").select(*RUN_COLUMNS, "user_id").distinct()
    counts["users"] = wh.load("users", corpus.users.join(authors.hint("merge"), "user_id"), run_list, mode)
    posts = rows.select(*RUN_COLUMNS, F.col("status_id").alias("tweet_id")).distinct()
    for table, child in (("mentions", corpus.flat_mentions), ("urls", corpus.flat_urls),
                         ("hashtags", corpus.flat_hashtags)):
        counts[table] = wh.load(table, child.drop(*RUN_COLUMNS).distinct().join(posts.hint("merge"), "tweet_id"), run_list, mode)
    return counts


def load_flat_run(wh: TableSet, corpus: Corpus, run: Run, model: LabelModel | None,
                  mode: str = "overwrite") -> dict[str, dict[Run, int]]:
    """``load_flat_runs`` for one run."""
    return load_flat_runs(wh, corpus, [run], model, mode)


def read_run_posts(wh: TableSet, run: Run) -> DataFrame:
    return runs.select_run(wh.table("tweets"), *run).select(*POST_OUTPUT)


def load_export_run(spark: SparkSession, data_dir: str, run: Run = ("dataset", "maelis"),
                    warehouse_dir: str | None = None, model: LabelModel | None = None) -> DataFrame:
    """Label and load one flat run; returns its loaded warehouse post rows.

    Regular loads pass a saved ``model``, so that none trains and labels stay
    the same from load to load. Without one, it is trained on the current labels.
    """
    c = Corpus(spark, data_dir)
    wh = warehouse(spark, warehouse_dir or scratch_dir(spark, "warehouse"))
    load_flat_run(wh, c, run, model or label_model(c))
    return read_run_posts(wh, run)


def load_nested_run(wh: TableSet, corpus: Corpus, model: LabelModel | None) -> Run:
    """Label the API run's posts in its languages and load all seven tables."""
    run = (corpus.api_run.source, corpus.api_run.search_query)
    obs = Observation("parse_api")
    wh.load("tweets", labelled_posts(corpus.api_posts_in_languages, model, obs), [run])
    log.info("api run: %s", obs.get)
    for table, rows in (("users", corpus.api_users), ("mentions", corpus.api_mentions),
                        ("annotations", corpus.api_annotations),
                        ("context_annotations", corpus.api_context_annotations),
                        ("urls", corpus.api_urls), ("hashtags", corpus.api_hashtags)):
        wh.load(table, rows, [run])
    return run


def load_api_run(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                 model: LabelModel | None = None) -> DataFrame:
    """Load the API run; returns its loaded warehouse post rows."""
    c = Corpus(spark, data_dir)
    wh = warehouse(spark, warehouse_dir or scratch_dir(spark, "warehouse"))
    return read_run_posts(wh, load_nested_run(wh, c, model or label_model(c)))


def load_keyword_runs(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                      model: LabelModel | None = None) -> DataFrame:
    """Derive every keyword run from post text, then label and load all runs together.

    The landing table is matched against the keywords once; the five tables are
    derived from the stored matches.
    """
    c = Corpus(spark, data_dir)
    wh = warehouse(spark, warehouse_dir or scratch_dir(spark, "warehouse"))
    keyword_runs = runs.keyword_runs_of(c.keyword_runs)
    run_list = [(r.source, r.search_query) for r in keyword_runs]
    tagged = stored(runs.tag_keyword_runs(c.tagged_text_rows(), keyword_runs), "keyword-rows")
    model = model or label_model(c)
    with spread(spark, tagged.count()):
        counts = {
            "posts": wh.load("tweets", labelled_posts(flat.flat_posts(tagged), model), run_list),
            "users": wh.load("users", flat.flat_users(tagged), run_list),
            "mentions": wh.load("mentions", flat.flat_mentions(tagged), run_list),
            "urls": wh.load("urls", flat.flat_urls(tagged), run_list),
            "hashtags": wh.load("hashtags", flat.flat_hashtags(tagged), run_list),
        }
    return counts_frame(spark, counts)


def reload_run_idempotent(spark: SparkSession, data_dir: str, mode: str = "overwrite",
                          warehouse_dir: str | None = None) -> DataFrame:
    """Load 'maelis', then 'oren', then 'maelis' again; stored counts per run."""
    c = Corpus(spark, data_dir)
    wh = warehouse(spark, warehouse_dir or scratch_dir(spark, "warehouse"))
    model = label_model(c)
    sequence = [("dataset", "maelis"), ("dataset", "oren"), ("dataset", "maelis")]
    for run in sequence:
        load_flat_run(wh, c, run, model, mode)
    tables = {"tweets": "posts", "users": "users", "mentions": "mentions", "urls": "urls",
              "hashtags": "hashtags"}
    counts = wh.partition_counts(sorted(set(sequence)), list(tables))
    mapping = F.create_map(*[x for k, v in tables.items() for x in (F.lit(k), F.lit(v))])
    return counts.withColumn("table", mapping[F.col("table")])
