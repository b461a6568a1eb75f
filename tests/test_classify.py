"""Classifiers: held-out accuracy, null handling, determinism, custom models."""

import re

import pytest
from pyspark.sql import functions as F

from postsift.operators import classify
from postsift.operators.classify import (LabelModel, classify_with, label_entities, post_texts, register_model,
                                         train_label_model, training_examples)
from postsift.plans import labelling
from postsift.plans.corpus import Corpus
from postsift.schemas import LABEL_SETS

BARS = {"sentiment": 0.60, "emotion": 0.50, "topic": 0.50, "entity": 0.40}


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    c = Corpus(spark, medium_dir)
    examples = training_examples(c.flat_posts, c.current_labels)
    train, test = examples.randomSplit([0.8, 0.2], seed=11)
    return c, train.cache(), test.cache()


def test_held_out_accuracy_meets_bars(spark, split):
    corpus, train, test = split
    model = train_label_model(train)
    scored = model.transform(test.select("tweet_id", "text"))
    for task, bar in BARS.items():
        truth = test.select("tweet_id", F.col(task).alias("truth"))
        english = corpus.landing.export_rows.where(F.col("lang") == "en").select(
            F.col("status_id").alias("tweet_id"))
        acc = (scored.join(truth, "tweet_id").join(english, "tweet_id", "left_semi")
               .where(F.col("truth").isNotNull())
               .agg(F.avg((F.col(task) == F.col("truth")).cast("double"))).first()[0])
        assert acc >= bar, (task, acc)


def test_labels_null_iff_text_null_and_equal_texts_agree(spark, split):
    _, train, _ = split
    model = train_label_model(train)
    long_text = "love great " * 3000  # made up: a very long post
    df = spark.createDataFrame([("a", "so happy love it"), ("b", "so happy love it"), ("c", None),
                                ("d", long_text), ("e", "")], "tweet_id string, text string")
    rows = {r.tweet_id: r for r in model.transform(df, score_tasks=["topic"]).collect()}
    for task, labels in LABEL_SETS.items():
        assert rows["c"][task] is None
        for k in "abde":
            assert rows[k][task] in labels
        assert rows["a"][task] == rows["b"][task]
    assert 0.0 <= rows["a"]["topic_score"] <= 1.0


def test_entity_comes_from_the_most_confident_phrase(spark, split):
    _, train, test = split
    model = train_label_model(train, ["entity"])
    posts = test.select("tweet_id", "text").orderBy("tweet_id").limit(20).collect() + [("none", None), ("blank", "")]
    parts = []
    for key, text in posts:
        words = [w for w in re.split(r'[\s,.!?;:"()]+', text or "") if w]
        parts += [(key, " ".join(words[i:i + 3])) for i in range(max(len(words) - 2, 1))]
    scored = model.transform(spark.createDataFrame(parts, "tweet_id string, text string"), score_tasks=["entity"])
    best = {}
    for r in scored.collect():
        best[r.tweet_id] = max(best.get(r.tweet_id, (0.5, None)), (r.entity_score, r.entity))
    df = spark.createDataFrame(posts, "tweet_id string, text string")
    whole = {r.tweet_id: r.entity for r in model.transform(df).collect()}
    got = {r.tweet_id: r.entity for r in label_entities(model, df).collect()}
    assert got == {key: best[key][1] or whole[key] for key, text in posts if text is not None} | {"none": None}


def test_phrases_are_not_sorted(spark, split, capsys):
    model = train_label_model(split[1], ["entity"])
    label_entities(model, split[0].post_texts).explain()
    above = capsys.readouterr().out.split("Generate inline")[0]
    assert "Aggregate" in above and above.rindex("HashAggregate") > above.rfind("SortAggregate")


def test_examples_in_many_parts_are_trained_on_in_few(spark, split, monkeypatch):
    parts, real = [], classify._estimator

    class Watched:
        def __init__(self, *settings):
            self.estimator = real(*settings)

        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())
            return self.estimator.fit(rows)
    monkeypatch.setattr(classify, "_estimator", Watched)
    train_label_model(split[1].repartition(12), ["topic"])
    assert parts == [2]


def test_each_query_meets_its_bar(spark, medium_dir):
    c = Corpus(spark, medium_dir)
    english = c.landing.export_rows.where("lang = 'en'").select(F.col("status_id").alias("tweet_id"))
    for task, bar in BARS.items():
        out = getattr(labelling, f"classify_{task}")(spark, medium_dir)
        truth = c.current_labels.select("tweet_id", F.col(task).alias("truth")).where("truth IS NOT NULL")
        hits = out.join(truth, "tweet_id").join(english, "tweet_id", "left_semi")
        assert hits.agg(F.avg((F.col(task) == F.col("truth")).cast("double"))).first()[0] >= bar, task


def test_agreement_is_measured_on_held_out_posts(spark, medium_dir):
    labelled = Corpus(spark, medium_dir).current_labels.count()
    for r in labelling.label_agreement(spark, medium_dir).collect():
        assert 0 < r.posts < labelled / 3
        assert BARS[r.task] <= r.accuracy < 1


def test_model_round_trip(spark, split, tmp_dir):
    _, train, test = split
    model = train_label_model(train, ["sentiment"])
    model.save(spark, f"{tmp_dir}/model")
    again = LabelModel.load(spark, f"{tmp_dir}/model")
    a = model.transform(test.select("tweet_id", "text"), tasks=["sentiment"]).orderBy("tweet_id").collect()
    b = again.transform(test.select("tweet_id", "text"), tasks=["sentiment"]).orderBy("tweet_id").collect()
    assert a == b


def test_enrich_covers_every_post(spark, small_dir):
    out = labelling.enrich_posts(spark, small_dir)
    c = Corpus(spark, small_dir)
    assert out.count() == c.flat_posts.select("tweet_id").distinct().count()
    assert out.columns == ["tweet_id", "sentiment", "emotion", "topic", "entity"]


def stub_model():
    # A deterministic stand-in for a user's model, made up for the test.
    def run(texts):
        return ["long" if len(t) > 20 else "short" for t in texts]
    return run


def test_custom_model_dataframe_and_sql_agree(spark):
    df = spark.createDataFrame([("1", "tiny"), ("2", "a considerably longer text"), ("3", None)],
                               "tweet_id string, text string")
    out = {r.tweet_id: r.size for r in classify_with(df, {"size": stub_model}).collect()}
    assert out == {"1": "short", "2": "long", "3": None}
    register_model(spark, "size_of", stub_model)
    df.createOrReplaceTempView("stub_posts")
    sql = {r.tweet_id: r.s for r in spark.sql("SELECT tweet_id, size_of(text) AS s FROM stub_posts").collect()}
    assert sql == out


def test_post_texts_one_per_post(spark, small_dir):
    c = Corpus(spark, small_dir)
    texts = post_texts(c.flat_posts)
    assert texts.count() == texts.select("tweet_id").distinct().count()
