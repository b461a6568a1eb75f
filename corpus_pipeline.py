"""From raw documents to mixed, tokenized training text, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows it is given.
The first four return the columns of ``docs``; the last returns token ids in mix order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm import line_dedup, mixing, segment, simhash, toxicity
from postsift.llm.queries import table
from postsift.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the grammar learned from the folder's labels scores below one half."""
    grammar = toxicity.learn(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity("text", grammar) < 0.5)


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; ``n_chars`` follows the text."""
    rest = line_dedup.drop_boilerplate(docs, "source", "text")
    cut = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return rest.withColumn("n_chars", cut.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates."""
    return simhash.one_per_group(docs, "doc_id", "text", 3, 3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in files whose order interleaves the sources at their tempered shares."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return mixing.in_mix_order(mixing.mix(rows, "source", "doc_id")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two different tokenizations of every document, by the model in the folder ``TOKENIZER_DIR``.

    Files do not keep the order of rows, so every row has its document's
    ``slot`` in the mix of sources, and rows are sorted by it.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    placed = mixing.mix(docs.select("doc_id", "source", "text"), "source", "doc_id")
    ordered = mixing.in_mix_order(placed, rows_per_part=2000).select(F.struct("doc_id", "slot").alias("key"), "text")
    return segment.sampled_pieces(ordered, "key", "text", model, 2, "key.doc_id").select("id.*", *segment.OUT)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_site_lines),
    ("near_duplicates", keep_one_copy),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the folder's documents; each stage is stored before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
