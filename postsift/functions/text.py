"""Text expressions: keyword containment, tokens and word shingles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_keywords(text: Column | str, keywords: Sequence[str]) -> Column:
    """Array of the keywords that ``text`` contains, case-sensitive.

    One pass over the text for all keywords: the keyword list is a literal
    array evaluated per row, so no join against a keyword table is needed.
    """
    t = F.col(text) if isinstance(text, str) else text
    lits = F.array(*[F.lit(k) for k in keywords]) if keywords else F.array().cast("array<string>")
    return F.filter(lits, lambda k: F.instr(t, k) > 0)


def normalise_words(text: Column | str) -> Column:
    """Lower case, runs of white space collapsed to one space, trimmed."""
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(F.lower(t), r"\s+", " "))


def word_shingles(normalised: Column | str, width: int = 3) -> Column:
    """Distinct consecutive ``width``-word sequences; a shorter text is one shingle."""
    n = F.col(normalised) if isinstance(normalised, str) else normalised
    words = F.split(n, " ")
    count = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(count - width, F.lit(0)))
    shingles = F.transform(
        starts, lambda i: F.array_join(F.slice(words, i + 1, F.least(F.lit(width), count)), " "))
    return F.array_distinct(shingles)
