"""Labelling queries: each post labelled by the trained classifiers."""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import runs
from postsift.operators.aspects import label_aspects
from postsift.operators.classify import (SETTINGS, LabelModel, label_entities, label_posts,
                                         train_label_model, training_examples)
from postsift.plans.corpus import Corpus
from postsift.schemas import LABEL_SETS
from postsift.session import checkpoint_root, found_paths, stored

log = logging.getLogger(__name__)


def label_model(corpus: Corpus, tasks=tuple(LABEL_SETS), labels: DataFrame | None = None) -> LabelModel:
    """Classifiers for ``labels`` (the corpus's current human labels), trained only when these change.

    Each task's model is saved in the shared checkpoint folder under a digest of
    the labelled texts and the training settings, where later jobs find it.
    """
    spark = corpus.spark
    labels = corpus.current_labels if labels is None else labels
    examples = stored(training_examples(corpus.post_texts, labels), "labelled-texts")
    row = F.xxhash64(*sorted(examples.columns)).cast("decimal(38,0)")
    digest = hashlib.sha256(f"{examples.agg(F.count(F.lit(1)), F.sum(row)).first()} {SETTINGS}".encode()).hexdigest()
    root, models = f"{checkpoint_root(spark)}/postsift-labels-{digest[:24]}", []
    for task in tasks:
        saved = found_paths(spark, f"{root}-{task}-*/labels/_SUCCESS")
        if saved:
            models.append(LabelModel.load(spark, saved[0].removesuffix("/labels/_SUCCESS")))
        else:
            log.info("training the %s model", task)
            models.append(train_label_model(examples, [task]))
            models[-1].save(spark, f"{root}-{task}-{uuid.uuid4().hex[:8]}")
    return LabelModel(models[0].featurizer, {t: m for one in models for t, m in one.models.items()},
                      {t: names for one in models for t, names in one.labels.items()})


def _classify(spark: SparkSession, data_dir: str, task: str, scores=()) -> DataFrame:
    c = Corpus(spark, data_dir)
    model = label_model(c, [task])
    return label_posts(model, c.post_texts, [task], scores)


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classify(spark, data_dir, "sentiment")


def classify_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classify(spark, data_dir, "emotion")


def classify_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classify(spark, data_dir, "topic", scores=("topic",))


def classify_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of the most confident entity found in each post's text."""
    c = Corpus(spark, data_dir)
    return label_entities(label_model(c, ["entity"]), c.post_texts)


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four labels for every post, each as its own query gives it."""
    c = Corpus(spark, data_dir)
    model = label_model(c)
    others = label_posts(model, c.post_texts, [t for t in LABEL_SETS if t != "entity"])
    return others.join(label_entities(model, c.post_texts).hint("merge"), "tweet_id").select("tweet_id", *LABEL_SETS)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each post says about each keyword of the dataset runs that it names."""
    c = Corpus(spark, data_dir)
    keywords = sorted({r.keyword for r in runs.keyword_runs_of(c.keyword_runs, source="dataset")})
    posts = c.tagged_text_rows().select(F.col("status_id").alias("tweet_id"), "text")
    return label_aspects(label_model(c, ["sentiment"]), posts, keywords)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, how often a classifier agrees with the current human label on
    English posts that it was not trained on.

    A fifth of the labelled texts, chosen by checksum, is held out, so copies of
    one text are never on both sides.
    """
    c = Corpus(spark, data_dir)
    examples = stored(training_examples(c.post_texts, c.current_labels), "labelled-texts")
    held_out = F.crc32("text") % 5 == 0
    model = train_label_model(examples.where(~held_out))
    english = c.landing.export_rows.where(F.col("lang") == "en").select(
        F.col("status_id").alias("tweet_id"))
    truth = examples.where(held_out).join(english, "tweet_id", "left_semi").select(
        "text", *[F.col(t).alias(f"true_{t}") for t in LABEL_SETS])
    pairs = F.array(*[F.struct(F.lit(t).alias("task"), F.col(f"true_{t}").alias("truth"),
                               F.col(t).alias("predicted")) for t in LABEL_SETS])
    return model.transform(truth).select(F.inline(pairs)).groupBy("task").agg(
        F.count("truth").alias("posts"),
        F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("accuracy"))
