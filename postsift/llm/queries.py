"""The operators applied to whole tables of a data folder, with production settings.

Every function takes ``(spark, data_dir)``. A folder holds one Parquet table per
name: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm import class_lm, line_dedup, mixing, multiset_hash, repeats, secret_tagger, segment, sharding, simhash
from postsift.llm import top_products, toxicity, turn_trie, vantage_clusters
from postsift.llm.numbering import numbered
from postsift.session import stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, vector): the embeddings without null or infinite components, in steps of 1/64."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return table(spark, data_dir, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), steps.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector, over components in steps of 1/64."""
    vectors = whole_vectors(spark, data_dir)
    return top_products.top_products(vectors.where("id % 20 = 0"), vectors, 20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    grammar = toxicity.learn(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's order-free fingerprint, beside that of an edited copy."""
    return multiset_hash.compare_with_next(table(spark, data_dir, "documents"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = class_lm.train(docs.where(~held_out), "text")
    scored = class_lm.score(docs, "doc_id", "text", model, counts).withColumnRenamed("id", "doc_id")
    return scored.withColumn("held_out", held_out)


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's visible text without the lines its site repeats."""
    pages = stored(table(spark, data_dir, "pages").select(
        "page_id", line_dedup.site_of(F.col("url")).alias("site"),
        line_dedup.visible_text(F.col("html")).alias("text")), "page-texts")
    return line_dedup.drop_boilerplate(pages, "site", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes that started earlier."""
    kept = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group it is linked to, over three-word shingles."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), "doc_id", "text", 3, 3)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def sampled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different tokenizations of every document, by the model in the folder ``TOKENIZER_DIR``.

    ``exact`` says whether the decoded sample equals the document's text.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segment.sampled_pieces(table(spark, data_dir, "documents"), "doc_id", "text", model, 2, decode=True
                                  ).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's slot in a mix that tempers the sources' sizes."""
    return mixing.mix(table(spark, data_dir, "documents").select("doc_id", "source"), "source", "doc_id")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, alike in length, lines and script."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (size + 8).alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copy_of"), F.log2(size + 1.0).alias("length"),
        F.log2(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1.0).alias("lines"),
        (F.length(text) / (size + 1.0)).alias("script"))
    dealt = sharding.kd_shards(docs, "size", ["length", "lines", "script"], "copy_of", "doc_id", 24)
    return numbered(dealt, "shard", F.col("doc_id"), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 64-component vector's cluster after three rounds from 16 hash-chosen vectors."""
    found = vantage_clusters.cluster(whole_vectors(spark, data_dir), 64, 16, 3,
                                     F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256))
    total = F.sum(F.col("inertia").cast("decimal(38,0)")).over(Window.partitionBy())
    places = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"),
        F.least(total, F.lit(vantage_clusters.LARGEST)).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256).alias("centroid_sha256"))
    return found.members.withColumnRenamed("id", "vec_id").join(F.broadcast(places), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each prefix that conversations share, once they open alike.

    Up to three first turns of each conversation, as many as its id's CRC-32
    modulo 4 says, are replaced by those of the first of its 20 neighbours.
    """
    own = stored(turn_trie.encode_turns(table(spark, data_dir, "conversations")), "turn-sequences")
    openings = own.where("conv_id % 20 = 0").select(F.col("conv_id").alias("opener"), F.slice("turns", 1, 3).alias("opening"))
    given = (F.crc32(F.col("conv_id").cast("string")) % 4).cast("int")
    opening = F.slice(F.coalesce("opening", F.slice("turns", 1, 0)), F.lit(1), given)
    rest = F.slice("turns", given + 1, F.size("turns"))
    rebuilt = own.join(openings, F.col("conv_id") - F.col("conv_id") % 20 == F.col("opener"), "left")
    return turn_trie.prefix_nodes(rebuilt.select("conv_id", F.concat(opening, rest).alias("turns")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: those of the three patterns counted and digested, and all listed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_tagger.find_secrets(docs, "doc_id", "text", secret_tagger.learn(docs, "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
