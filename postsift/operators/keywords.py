"""Finding which of many keywords each text contains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW = 64
ANCHOR = 4


def with_keywords(rows: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` once for each row of ``known`` whose ``keyword`` their text contains, with the columns of ``known``.

    Matching is case-sensitive; a null text contains nothing. Up to ``FEW``
    keywords are looked for one by one, in one pass over the text. More of them
    become a table by their first ``ANCHOR`` characters: a text meets only the
    keywords that begin like some part of it, and is then searched for these.
    Both ways find the same. Spark broadcasts the table while it is small.
    """
    names = known.columns
    some = known.limit(FEW + 1).collect()
    if not some:
        return rows.join(known, F.lit(False))
    if len(some) <= FEW:
        kind = f"array<{known.schema.simpleString()}>"
        each = F.array(*(F.struct(*(F.lit(r[c]).alias(c) for c in names)) for r in some)).cast(kind)
        return rows.select("*", F.inline(F.filter(each, lambda k: F.instr(F.col(text), k["keyword"]) > 0)))
    anchored = known.withColumn("anchor", F.substring("keyword", 1, ANCHOR))
    sizes = [r[0] for r in anchored.select(F.length("anchor")).distinct().collect()]

    def parts(size: int) -> Column:
        """Every run of ``size`` characters in the text; shorter ones at its end do no harm."""
        if not size:
            return F.array(F.lit(""))
        return F.transform("characters", lambda c, i: F.concat_ws(
            "", c, *(F.get("characters", i + k) for k in range(1, size))))
    anchors = F.array_distinct(F.concat(*map(parts, sizes)))
    # Reaching a place in a string takes time in proportion to its distance; in an array it doesn't.
    split = rows.withColumn("characters", F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)))
    met = split.select(*rows.columns, F.explode(anchors).alias("anchor")).join(anchored, "anchor")
    return met.where(F.instr(F.col(text), F.col("keyword")) > 0).drop("anchor")


def keywords_by_key(rows: DataFrame, key: str, known: DataFrame, text: str = "text") -> DataFrame:
    """(``key``, keyword), distinct: the keywords of ``known`` that the texts of each key contain.

    This is for very many keywords, none of which is empty or holds a space. A
    text then contains one where a word between its spaces does, so each distinct
    word is searched once. It meets the keywords whose beginning, cut to the
    longest power of two of characters, is a part of the word.
    """
    words = rows.select(key, F.explode(F.array_distinct(F.split(text, " "))).alias("word"))
    size = F.pow(F.lit(2), F.floor(F.log2(F.length("keyword")))).cast("int")
    anchored = known.select("keyword", F.substring("keyword", F.lit(1), size).alias("anchor"))
    sizes = sorted(r[0] for r in known.select(size).distinct().collect())
    if not sizes:
        return words.select(key, F.col("word").alias("keyword")).where(F.lit(False))

    def parts(size: int) -> Column:
        """Every run of ``size`` characters in the word; shorter ones at its end do no harm."""
        return F.transform("characters", lambda c, i: F.array_join(F.slice("characters", i + 1, size), ""))
    spelled = words.select("word").distinct().select("word", F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)).alias("characters"))
    met = spelled.select("word", F.explode(F.array_distinct(F.concat(*map(parts, sizes)))).alias("anchor")).join(anchored, "anchor")
    held = met.where(F.instr(F.col("word"), F.col("keyword")) > 0).select("word", "keyword")
    # Words take far more room than the file they come from, so none are broadcast for its size.
    return words.join(held.hint("merge"), "word").select(key, "keyword").distinct()
