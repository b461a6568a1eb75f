"""Text classification of posts: sentiment, emotion, topic and entity.

Two backends share one shape (a string label column per task, null
exactly when the text is null; equal texts get equal labels):

* ``LabelModel``, the default: linear classifiers over word presence
  (every word is hashed to one of 2^16 features, so none is left out and
  the model stays a bounded broadcast), trained with
  Spark ML from the human labels in ``post_labels``: complement Naive Bayes (one aggregation pass) for
  sentiment, emotion and entity, multinomial logistic regression (a few dozen
  L-BFGS passes) for the many-class topic task, where it is
  markedly more accurate on small label sets. Scoring is a map-side
  expression over a fixed-size coefficient matrix, so labelling needs no
  shuffle and no Python worker.
* ``classify_with``: any user model, as a factory for a function
  ``list[str] -> list[str]`` (optionally with scores), run in an iterator
  Pandas UDF that loads the model once per worker and labels Arrow
  batches.

The whole text is scored; nothing is cut off.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel, NaiveBayes,
                                       NaiveBayesModel)
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.schemas import LABEL_SETS

TOKEN_SEPARATORS = r"[\s,.!?;:\"()]+"
WORD_FEATURES = 1 << 16
FEATURES = "__features"
# In every pass, regression adds up a gradient of all features and labels from each part of the examples
# (10 MB for topics) and sends the driver the sum. Examples are bounded, so few parts do.
TRAINING_PARTS = 2
_TEXT = "__model_text"


# Estimator per task: "nb" (complement Naive Bayes) or "lr" (logistic regression).
DEFAULT_ESTIMATORS = {"sentiment": "nb", "emotion": "nb", "topic": "lr", "entity": "nb"}
# What a trained model depends on besides its examples.
SETTINGS = (TOKEN_SEPARATORS, WORD_FEATURES, DEFAULT_ESTIMATORS)
MODEL_CLASSES = {"nb": NaiveBayesModel, "lr": LogisticRegressionModel}


def _featurizer(features: int) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol=_TEXT, outputCol="__tokens", pattern=TOKEN_SEPARATORS),
        HashingTF(inputCol="__tokens", outputCol=FEATURES, binary=True, numFeatures=features),
    ])


def _estimator(kind: str, smoothing: float, max_iter: int, reg_param: float):
    if kind == "nb":
        return NaiveBayes(featuresCol=FEATURES, labelCol="__label", modelType="complement",
                          smoothing=smoothing)
    if kind == "lr":
        return LogisticRegression(featuresCol=FEATURES, labelCol="__label", family="multinomial",
                                  maxIter=max_iter, regParam=reg_param)
    raise ValueError(f"unknown estimator {kind!r}")


def _with_model_text(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn(_TEXT, F.coalesce(F.col(text_col), F.lit("")))


def label_index(labels: Sequence[str], column: str) -> Column:
    """0-based position of the label in ``labels`` (-1 when absent)."""
    arr = F.array(*[F.lit(x) for x in labels])
    return (F.array_position(arr, F.col(column)) - 1).cast("double")


@dataclass
class LabelModel:
    """Trained per-task classifiers over shared text features."""

    featurizer: PipelineModel
    models: dict[str, NaiveBayesModel | LogisticRegressionModel] = field(default_factory=dict)
    # Per task, the labels seen in training, in model class order. A class
    # never seen cannot be predicted (complement Naive Bayes would
    # otherwise favour it, having no evidence against it).
    labels: dict[str, list[str]] = field(default_factory=dict)

    def transform(self, df: DataFrame, text_col: str = "text",
                  tasks: Sequence[str] | None = None,
                  score_tasks: Sequence[str] = ()) -> DataFrame:
        """Add one label column per task (and ``<task>_score`` if asked)."""
        tasks = list(tasks or self.models)
        out = self.featurizer.transform(_with_model_text(df, text_col))
        added: list[str] = []
        for task in tasks:
            model = self.models[task].copy()
            pred, prob, raw = f"__{task}_pred", f"__{task}_prob", f"__{task}_raw"
            model.setPredictionCol(pred).setProbabilityCol(prob).setRawPredictionCol(raw)
            out = model.transform(out)
            labels = F.array(*[F.lit(x) for x in self.labels[task]])
            has_text = F.col(text_col).isNotNull()
            out = out.withColumn(task, F.when(has_text, F.element_at(labels, F.col(pred).cast("int") + 1)))
            if task in score_tasks:
                out = out.withColumn(f"{task}_score",
                                     F.when(has_text, F.array_max(vector_to_array(F.col(prob)))))
            added += [pred, prob, raw]
        drop = [c for c in out.columns if c.startswith("__")]
        return out.drop(*drop)

    def save(self, spark: SparkSession, path: str) -> None:
        self.featurizer.write().overwrite().save(f"{path}/featurizer")
        for task, model in self.models.items():
            model.write().overwrite().save(f"{path}/{task}")
        kinds = {t: ("lr" if isinstance(m, LogisticRegressionModel) else "nb")
                 for t, m in self.models.items()}
        rows = [(t, kinds[t], i, label) for t, labels in self.labels.items()
                for i, label in enumerate(labels)]
        spark.createDataFrame(rows, "task string, kind string, position int, label string").write.mode(
            "overwrite").parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelModel":
        rows = spark.read.parquet(f"{path}/labels").orderBy("task", "position").collect()
        labels: dict[str, list[str]] = {}
        kinds: dict[str, str] = {}
        for r in rows:
            labels.setdefault(r["task"], []).append(r["label"])
            kinds[r["task"]] = r["kind"]
        return cls(PipelineModel.load(f"{path}/featurizer"),
                   {t: MODEL_CLASSES[kinds[t]].load(f"{path}/{t}") for t in labels}, labels)


def train_label_model(examples: DataFrame, tasks: Sequence[str] = tuple(LABEL_SETS),
                      text_col: str = "text", word_features: int = WORD_FEATURES,
                      estimators: Mapping[str, str] = DEFAULT_ESTIMATORS,
                      smoothing: float = 1.0, max_iter: int = 20,
                      reg_param: float = 0.01) -> LabelModel:
    """Fit one classifier per task on rows with a text and that task's label.

    ``examples`` holds a text column and one label column per task (values
    from the task's label set; others are ignored). The shared features are
    cached for the duration of training (several passes for regression).
    """
    examples = _with_model_text(examples.where(F.col(text_col).isNotNull()), text_col).select(
        _TEXT, *tasks).persist()
    featurizer = _featurizer(word_features).fit(examples)
    features = featurizer.transform(examples).select(FEATURES, *tasks).coalesce(TRAINING_PARTS).persist()
    # The labels present per task: at most the label-set sizes (a few dozen
    # values), read back as one small aggregate.
    seen_row = features.agg(*[F.collect_set(F.when(F.col(t).isin(LABEL_SETS[t]), F.col(t))).alias(t)
                              for t in tasks]).first()
    models, labels = {}, {}
    for task in tasks:
        present = [x for x in LABEL_SETS[task] if x in set(seen_row[task] or [])]
        if not present:
            raise ValueError(f"no training rows carry a {task} label")
        rows = (features.withColumn("__label", label_index(present, task))
                .where(F.col("__label") >= 0).select(FEATURES, "__label"))
        estimator = _estimator(estimators.get(task, "nb"), smoothing, max_iter, reg_param)
        models[task], labels[task] = estimator.fit(rows), present
    features.unpersist()
    examples.unpersist()
    return LabelModel(featurizer, models, labels)


def post_texts(posts: DataFrame) -> DataFrame:
    """One row per post id with one of its non-null texts (the smallest)."""
    return posts.groupBy("tweet_id").agg(F.min("text").alias("text"))


def label_posts(model: LabelModel, posts: DataFrame, tasks: Sequence[str] | None = None,
                score_tasks: Sequence[str] = ()) -> DataFrame:
    """One row per post id with the labels of one of its non-null texts.

    Rows are scored where they lie (the model is a map-side expression);
    then per post the labels of the text with the smallest SHA-256 digest
    are kept. Only digests and labels are shuffled, never the texts, and
    equal texts always get equal labels. A post without text gets nulls.
    """
    tasks = list(tasks or model.models)
    outputs = tasks + [f"{t}_score" for t in score_tasks]
    scored = model.transform(posts.select("tweet_id", "text"), tasks=tasks, score_tasks=score_tasks)
    choice = F.when(F.col("text").isNotNull(),
                    F.struct(F.sha2(F.col("text"), 256).alias("digest"), *[F.col(c) for c in outputs]))
    best = scored.groupBy("tweet_id").agg(F.min(choice).alias("__best"))
    return best.select("tweet_id", *[F.col(f"__best.{c}").alias(c) for c in outputs])


def label_entities(model: LabelModel, posts: DataFrame, phrase_words: int = 3,
                   min_confidence: float = 0.5, key: str = "tweet_id") -> DataFrame:
    """One row per ``key`` with the type of the most confident entity in one of its texts.

    Every run of ``phrase_words`` words is scored as a possible entity. Where no
    phrase reaches ``min_confidence``, the whole text decides. As in
    ``label_posts``, the text with the smallest digest counts and no text is shuffled.
    """
    words = F.filter(F.split("text", TOKEN_SEPARATORS), lambda w: w != "")
    first = F.sequence(F.lit(1), F.greatest(F.size("words") - (phrase_words - 1), F.lit(1)))
    phrases = F.transform(first, lambda i: F.struct(
        F.lit(False).alias("whole"), F.array_join(F.slice("words", i, phrase_words), " ").alias("part")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part")))
    parts = (posts.select(key, "text", F.sha2("text", 256).alias("digest"), words.alias("words"))
             .select(key, "digest", F.inline_outer(F.when(
                 F.col("text").isNotNull(), F.concat(whole, phrases)))))
    scored = model.transform(parts, "part", ["entity"], ["entity"])
    # Numbers only are aggregated per text, which Spark keeps in one row per text instead of sorting all phrases.
    names = model.labels["entity"]
    sure = ~F.col("whole") & (F.col("entity_score") >= min_confidence)
    texts = scored.groupBy(key, "digest").agg(
        F.max(F.when(F.col("whole"), label_index(names, "entity"))).alias("overall"),
        *(F.max(F.when(sure & (F.col("entity") == name), F.col("entity_score"))).alias(f"best_{i}")
          for i, name in enumerate(names)))
    best = F.array_min(F.array(*(F.when(F.col(f"best_{i}").isNotNull(), F.struct(
        (-F.col(f"best_{i}")).alias("order"), F.lit(name).alias("entity"))) for i, name in enumerate(names))))
    overall = F.get(F.array(*map(F.lit, names)), F.col("overall").cast("int"))
    choice = F.when(F.col("digest").isNotNull(), F.struct("digest", F.coalesce(best["entity"], overall).alias("entity")))
    return texts.groupBy(key).agg(F.min(choice).alias("best")).select(key, "best.entity")


def training_examples(posts: DataFrame, current_labels: DataFrame,
                      max_posts: int = 200_000) -> DataFrame:
    """Texts of labelled posts with their current labels.

    About ``max_posts`` labelled posts are used, chosen by a hash of their id
    (all, if there are fewer), so training cost is bounded. Only their texts
    are shuffled.
    """
    total = F.lit(max(current_labels.count(), 1))
    chosen = current_labels.where(F.pmod(F.xxhash64("tweet_id"), total) < max_posts)
    labelled = posts.join(F.broadcast(chosen.select("tweet_id")), "tweet_id", "left_semi")
    return post_texts(labelled).where(F.col("text").isNotNull()).join(chosen, "tweet_id")


# -- pluggable models -------------------------------------------------------

ModelFn = Callable[[list[str]], list]
ModelFactory = Callable[[], ModelFn]


def _loaded(key: str, factory: ModelFactory) -> ModelFn:
    """The worker's model. It is kept on ``sys``, since code that is shipped by
    value gets new module globals with every task."""
    models = vars(sys).setdefault("_postsift_models", {})
    if key not in models:
        models[key] = factory()
    return models[key]


def _ship_by_value(factory: ModelFactory) -> None:
    """Pickle this package and the factory's module by value, so Python
    workers need neither installed."""
    from pyspark import cloudpickle

    for name in {__name__.split(".")[0], getattr(factory, "__module__", "").split(".")[0]}:
        module = sys.modules.get(name)
        if module is not None and name not in ("__main__", "builtins", ""):
            cloudpickle.register_pickle_by_value(module)


def _model_udf(factory: ModelFactory, with_score: bool):
    """Iterator Pandas UDF: the model loads once per worker and labels each distinct text of a batch once."""
    _ship_by_value(factory)
    key = uuid.uuid4().hex

    def outputs(texts: pd.Series) -> tuple[list, list[int]]:
        """The model's outputs, and which of them each text has (-1: null)."""
        codes, distinct = pd.factorize(texts)
        return list(_loaded(key, factory)(list(distinct))) if len(distinct) else [], codes.tolist()

    def labels_only(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found, codes = outputs(texts)
            yield pd.Series([found[i] if i >= 0 else None for i in codes], dtype=object)

    def with_scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, codes = outputs(texts)
            yield pd.DataFrame({
                "label": pd.Series([found[i][0] if i >= 0 else None for i in codes], dtype=object),
                "score": pd.Series([float(found[i][1]) if i >= 0 else float("nan") for i in codes], dtype="float64")})

    if with_score:
        return F.pandas_udf(with_scores, "struct<label:string,score:double>")
    return F.pandas_udf(labels_only, "string")


def classify_with(df: DataFrame, models: Mapping[str, ModelFactory], text_col: str = "text",
                  with_score: bool = False) -> DataFrame:
    """Add one column per entry of ``models`` (output column -> factory).

    Texts are scored where they lie and never shuffled. A model should give equal
    texts equal labels, since copies in different batches are scored apart.
    """
    for name, factory in models.items():
        df = df.withColumn(name, _model_udf(factory, with_score)(F.col(text_col)))
    return df


def register_model(spark: SparkSession, name: str, factory: ModelFactory) -> None:
    """Make a model callable from SQL as ``name(text)``."""
    spark.udf.register(name, _model_udf(factory, with_score=False))
