"""Near-duplicate texts by MinHash locality-sensitive hashing.

Texts are normalised (lower case, white space collapsed) and cut into
word 3-shingles. Identical shingle sets are grouped first (similarity 1).
Each distinct set gets ``bands * rows`` MinHash values from Spark ML's
``MinHashLSH`` over hashed shingle vectors (compiled, per row); sets
agreeing on all values of some band
become candidates, and every candidate pair is verified by its exact
Jaccard similarity, so no pair below the threshold is returned. With 20
bands of 5 rows a pair of similarity 0.8 is a candidate with probability
0.9996 (0.7: 0.975).
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import normalise_words, word_shingles
from postsift.session import stored

SHINGLE_SPACE = 1 << 24


def shingle_sets(texts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """id, shingles (sorted, distinct) and a key identifying the set."""
    shingles = F.array_sort(word_shingles(normalise_words(F.col(text_col))))
    out = texts.select(F.col(id_col).alias("id"), shingles.alias("shingles"))
    return out.withColumn("set_key", F.sha2(F.array_join("shingles", "\u0001"), 256))


def with_signature(sets: DataFrame, num_hashes: int, seed: int = 17) -> DataFrame:
    """Add ``sig``: ``num_hashes`` MinHash values of each row's shingles."""
    vectors = HashingTF(inputCol="shingles", outputCol="__vec", numFeatures=SHINGLE_SPACE,
                        binary=True).transform(sets)
    model = MinHashLSH(inputCol="__vec", outputCol="__hashes", numHashTables=num_hashes,
                       seed=seed).fit(vectors)
    signed = model.transform(vectors)
    sig = F.flatten(F.transform("__hashes", lambda v: vector_to_array(v)))
    return signed.withColumn("sig", sig).drop("__vec", "__hashes")


def jaccard(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(texts: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5,
                  id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Pairs (id_a < id_b) with shingle-set Jaccard similarity >= threshold.

    Stored shingles take many times their file size in memory, so every join asks
    for a merge join: a broadcast chosen by file size would fill the driver.
    """
    sets = stored(shingle_sets(texts, id_col, text_col), "shingle-sets")
    distinct_sets = stored(sets.groupBy("set_key").agg(F.first("shingles").alias("shingles")), "distinct-sets")
    signed = with_signature(distinct_sets, bands * rows)
    buckets = stored(signed.select("set_key", "sig").select(
        "set_key",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda j: F.xxhash64(F.slice(F.col("sig"), j * rows + 1, rows))))
        .alias("band", "bucket")), "minhash-buckets")
    a, b = buckets.alias("a"), buckets.alias("b").hint("merge")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                         & (F.col("a.set_key") < F.col("b.set_key")))
                  .select(F.col("a.set_key").alias("key_a"), F.col("b.set_key").alias("key_b"))
                  .distinct())
    shingles_a = distinct_sets.select(F.col("set_key").alias("key_a"), F.col("shingles").alias("sa")).hint("merge")
    shingles_b = distinct_sets.select(F.col("set_key").alias("key_b"), F.col("shingles").alias("sb")).hint("merge")
    verified = (candidates.join(shingles_a, "key_a").join(shingles_b, "key_b")
                .withColumn("similarity", jaccard(F.col("sa"), F.col("sb")))
                .where(F.col("similarity") >= threshold)
                .select("key_a", "key_b", "similarity"))
    members = sets.select("set_key", "id")
    across = (verified.join(members.select(F.col("set_key").alias("key_a"), F.col("id").alias("x")).hint("merge"), "key_a")
              .join(members.select(F.col("set_key").alias("key_b"), F.col("id").alias("y")).hint("merge"), "key_b")
              .select("x", "y", "similarity"))
    within = (members.alias("m").join(members.alias("n").hint("merge"), "set_key")
              .where(F.col("m.id") < F.col("n.id"))
              .select(F.col("m.id").alias("x"), F.col("n.id").alias("y"), F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                        F.col("similarity").cast("double").alias("similarity")).where(
        F.col("id_a") != F.col("id_b")).distinct()
