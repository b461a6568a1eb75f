"""Toxicity by a weighted finite-state grammar over clauses.

Three transducers run over each clause in turn. The first reads words and
writes symbols: insults with learned weights, threats, targets, negators and
verbs of reported speech. The second weakens what is negated or only reported.
The third strengthens what is aimed at somebody. A document's score comes from
its matched clauses, not from single words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
CLAUSE = re.compile(r"[.!?;:,\n]+")
HEAD = 4

# Closed word classes in English, German, French and Spanish.
TARGETS = frozenset("you your yours he she they du dich dir dein deine ihr euch sie er tu toi ton ta vous "
                    "votre il elle tú ti tu usted ustedes él ella".split())
NEGATORS = frozenset("not no never without nicht kein keine nie ohne ne pas jamais sans nunca sin ni".split())
REPORTERS = frozenset("said says told wrote claims reported sagte sagt schrieb behauptet dit disait écrit "
                      "prétend dijo dice escribió afirma".split())
THREATS = {"kill": 4.0, "murder": 4.0, "destroy": 2.0, "umbringen": 4.0, "töten": 4.0, "tuer": 4.0,
           "tuerai": 4.0, "matar": 4.0, "mataré": 4.0}

NEGATED_WORDS, NEGATED, REPORTED, AIMED = 3, 0.4, 0.6, 1.3


@dataclass
class Grammar:
    """``insults`` maps words, and stems ending in ``*``, to weights; ``fit`` turns clause scores into log-odds."""

    insults: dict[str, float] = field(default_factory=dict)
    fit: tuple[float, ...] = (-3.0, 1.0, 0.0)

    def __post_init__(self):
        self.heads = {w[:HEAD] for w in (*self.insults, *THREATS)}

    def symbols(self, words: Iterable[str]) -> Iterator[tuple[str, float]]:
        for w in words:
            weight = max((self.insults.get(f, 0.0) for f in features(w)), default=0.0) if w[:HEAD] in self.heads else 0
            if weight:
                yield "insult", weight
            elif w in THREATS:
                yield "threat", THREATS[w]
            else:
                yield ("target" if w in TARGETS else "negator" if w in NEGATORS
                       else "reporter" if w in REPORTERS else "other"), 0.0

    @staticmethod
    def scoped(symbols: Iterable[tuple[str, float]]) -> Iterator[tuple[str, float]]:
        negated, factor = 0, 1.0
        for symbol, weight in symbols:
            if symbol == "negator":
                negated = NEGATED_WORDS + 1
            elif symbol == "reporter":
                factor = REPORTED
            yield symbol, weight * factor * (NEGATED if negated else 1.0)
            negated = max(0, negated - 1)

    @staticmethod
    def aimed(symbols: Iterable[tuple[str, float]]) -> float:
        total, target = 0.0, False
        for symbol, weight in symbols:
            total += weight
            target |= symbol == "target"
        return total * (AIMED if target else 1.0)

    def clause_scores(self, text: str | None) -> list[float]:
        """The scores of the clauses that match; most texts have none."""
        text = (text or "").lower()
        if not any(w[:HEAD] in self.heads for w in set(WORD.findall(text))):
            return []
        scores = (self.aimed(self.scoped(self.symbols(WORD.findall(c)))) for c in CLAUSE.split(text))
        return [s for s in scores if s]

    def inputs(self, text: str | None) -> tuple[float, float, float]:
        scores = self.clause_scores(text)
        return 1.0, max(scores, default=0.0), float(np.log1p(sum(scores)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.fit, self.inputs(text)), -30, 30))))


def features(word: str) -> Iterator[str]:
    """The word and its stems of 4 to 6 letters."""
    yield word
    for n in range(HEAD, min(len(word), 7)):
        yield word[:n] + "*"


def _document_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = {0: Counter(), 1: Counter()}
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            counts[int(toxic)].update({f for w in set(WORD.findall((text or "").lower())) for f in features(w)})
    for toxic, own in counts.items():
        if own:
            yield pd.DataFrame({"feature": list(own), "toxic": toxic, "n": list(own.values())})


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_labels: int = 20_000, max_insults: int = 20_000,
          evidence: float = 30.0) -> Grammar:
    """A grammar learned from labelled documents.

    At most ``max_labels`` labels are used, chosen by a hash of the id. An
    insult is a word or stem found in a larger share of toxic than of clean
    documents, with a log-likelihood ratio of at least ``evidence``; the
    ``max_insults`` strongest count. Null ids and labels are left out. Without
    labels, only threats score.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_labels).dropDuplicates(["id"]))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("text", "toxic").cache()
    size = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    if not bad or not good:
        known.unpersist()
        return Grammar()
    counts = (known.mapInPandas(_document_counts, "feature string, toxic int, n long").groupBy("feature")
              .agg(F.sum(F.col("n") * F.col("toxic")).alias("t"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("c")))
    share = (F.col("t") + F.col("c")) / float(bad + good)
    ratio = 2 * (F.col("t") * F.log(F.col("t") / (bad * share))
                 + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (good * share))).otherwise(0))
    weight = F.log((F.col("t") + 0.5) / (bad + 1.0)) - F.log((F.col("c") + 0.5) / (good + 1.0))
    strong = (counts.where((F.col("t") > 0) & (F.col("t") / bad > F.col("c") / good) & (ratio >= evidence))
              .select("feature", weight.alias("weight")).where("weight > 2")
              .orderBy(F.desc(ratio), "feature").limit(max_insults).collect())
    grammar = Grammar({r.feature: r.weight for r in strong})

    def inputs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(*grammar.inputs(text), float(toxic)) for text, toxic in zip(frame["text"], frame["toxic"])]
            yield pd.DataFrame(rows, columns=["one", "best", "all", "toxic"])

    rows = known.mapInPandas(inputs, "one double, best double, all double, toxic double").toPandas().to_numpy()
    known.unpersist()
    grammar.fit = tuple(_logistic(rows[:, :3], rows[:, 3]).tolist())
    return grammar


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, drawn slightly towards zero weights."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (y - p) - ridge * w)
        w += np.clip(step, -2, 2)
    return w


def toxicity(text: str, grammar: Grammar) -> Column:
    """A column of scores from 0 to 1 of the string column ``text``; null scores as an empty text."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(t) for t in texts.to_pylist()], pa.float64())
    return scores.asNondeterministic()(F.col(text))
