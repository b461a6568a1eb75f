"""Secrets by pattern against plain regular expressions, and the field on secrets it never saw.

All credentials here are made up for the tests.
"""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from postsift.llm import secret_tagger as st
from postsift.llm.texts import blocks

SCHEMA = "doc_id long, text string, secrets string"
HEX = "0b1c2d3e4f5061728394a5b6c7d8e9fa0b1c2d3e"
PROSE = "The river rose in 2019 and the old mill, built in stone, stood firm."
FORMS = [f'{PROSE} token = "{{}}" {PROSE}', f"{PROSE} password={{}} {PROSE}", f"{PROSE} {{}} {PROSE}"]
TEXTS = [form.format(HEX[i:] + HEX[:i]) for i in range(40) for form in FORMS]
TEXTS += [f"{PROSE} AKIA{HEX[i:i + 16].upper()} {PROSE}" for i in range(24)] + [f"{PROSE} Part {i}." for i in range(60)]


def plain(text):
    """The patterns' spans by definition, on characters."""
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = re.compile(f"({name}|[aA][pP][iI]_?[kK][eE][yY])[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def field(spark):
    return st.learn(spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], SCHEMA), "text")


def test_patterns_equal_their_definition_and_odd_rows_have_none(spark, field):
    texts = [None, "", " ", "é\u00a0ß password=ünder", "Pa\u017fsword=abcdefgh", "key: token: abcdefgh", "token==abcde",
             "secret=token=abcdef TOKEN : 'abc.def'", f"ÄÖ {HEX} ÄÖ", "xAKIA" + "Z9" * 8, "AKIA" + "Z9" * 7, "AKIAAKIA" * 4,
             f"api_key='{HEX}'", "x" * 3_000_000 + f" passwd: {HEX}", "a\ntoken=\nabcdefg", HEX[:23], HEX[:24], *TEXTS]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, texts[3], None)]
    got = st.find_secrets(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", field).collect()
    assert len(got) == len(rows)
    for r in got:
        base = [tuple(s) for s in r["secrets"] if s["kind"] != "tagged"]
        assert base == plain(texts[r["doc_id"]] or ""), texts[r["doc_id"]][:80]


def test_field_finds_secrets_of_other_forms_and_leaves_prose(spark, field):
    secrets = ["ghx_16C7e42F292c6912E7710c838347Ae178B4a", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLE", "7f3a99c1b2d4e5f60718"]
    texts = [f"{PROSE} My key is {s} so keep it. {PROSE}" for s in secrets]
    texts += [PROSE, "Call +1 555 123 4567 or see https://example.org/title-of-the-page/12345 on 2019-04-01."]
    got = st.find_secrets(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA), "doc_id", "text", field)
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["secrets"]] for r in got.collect()}
    assert found == {0: [secrets[0]], 1: [secrets[1]], 2: [secrets[2]], 3: [], 4: []}


def test_best_labels_equal_brute_force():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 7):
        for _ in range(20):
            scores, pairs, begin = rng.normal(size=(n, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
            first = np.append(True, rng.random(n - 1) < 0.3)

            def worth(labels):
                return sum(scores[t, y] + (begin[y] if first[t] else pairs[labels[t - 1], y]) for t, y in enumerate(labels))
            best = max(itertools.product(range(3), repeat=n), key=worth)
            assert tuple(st.best_labels(scores, first, st.Field(None, None, pairs, begin))) == best


def test_tokens_never_span_texts():
    block = next(blocks(pa.array(["ab", "", "cd, e"])))
    found = st.tokens(block)
    assert [block.data[s:e].tobytes() for s, e in zip(found.starts, found.ends)] == [b"ab", b"cd", b",", b"e"]
    assert found.text.tolist() == [0, 2, 2, 2]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert st.find_secrets(empty, "doc_id", "text", st.learn(empty, "text")).count() == 0
