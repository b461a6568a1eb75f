"""The toxicity grammar: its transducers, and learning on made-up labels."""

import random

from postsift.llm import toxicity


def test_negation_report_and_target_change_a_clause():
    g = toxicity.Grammar({"blorgs*": 3.0})
    plain, = g.clause_scores("He met one. The blorgsome thing")
    assert plain == 3.0
    assert g.clause_scores("you blorgsy thing")[0] > plain
    assert g.clause_scores("not a blorgsy thing")[0] < plain
    assert g.clause_scores("somebody wrote blorgsy things")[0] < plain
    assert g.clause_scores("I will kill you")[0] > 0
    assert g.clause_scores("a calm text") == g.clause_scores(None) == g.clause_scores("") == []


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    plain = ["stone", "river", "light", "cloud", "green", "house", "table"]
    docs, labels = [], []
    for i in range(600):  # "vrumple" and its endings are insults made up for the test
        bad = i % 5 == 0
        words = rng.choices(plain, k=40) + ["vrumple" + rng.choice(["", "r", "st", "ing"])] * bad
        rng.shuffle(words)
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(bad), "y"))
    docs += [(900, None, None), (901, "", "x"), (None, "Vrumplering house", "x")]
    labels += [(None, 1, "y"), (5, None, "y"), (7, 0, "y")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int, text string").where("doc_id is null or doc_id < 400")
    grammar = toxicity.learn(frame, known)
    got = {r.doc_id: r.s for r in frame.select("doc_id", toxicity.toxicity("text", grammar).alias("s")).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert got[900] == got[901] < 0.5 < got[None]
    assert toxicity.learn(frame, known.limit(0)) == toxicity.Grammar()


def test_short_insults_are_learned(spark):
    rows = [(i, "a calm river" + " zub" * (i % 5 == 0), int(i % 5 == 0)) for i in range(300)]  # "zub" is made up for the test
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert grammar.score("one zub here") >= 0.5 > grammar.score("one zubby river")
