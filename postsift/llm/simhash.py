"""SimHash near-duplicates, found by multi-index hashing.

A fingerprint has one bit per position of a 64-bit hash, set where more than
half of a text's word shingles set it. Texts whose fingerprints differ in few
bits are linked; linked texts form groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators.graph import component_labels
from postsift.session import stored

SEED = 42
HALF = 32


def fingerprint(text: bytes | None, width: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    than ``width`` words is one shingle; one without words, or null, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i:i + width]), SEED) for i in range(n)), np.uint64, n)
    ones = sum(np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
               for part in np.array_split(hashes, n // 65536 + 1))
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint_column(text: str, width: int):
    """A column of fingerprints of the string column ``text``."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, width) for x in texts.cast(pa.binary()).to_pylist()], pa.int64())
    return fingerprints.asNondeterministic()(F.col(text))


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (src < dst) of the distinct longs ``print`` that differ in 1 to ``max_bits`` bits.

    Two fingerprints within ``max_bits`` differ in at most half as many bits
    in one of their 32-bit halves. Each half is a table; every fingerprint
    looks up all values within that distance of its own half, and each match
    is verified over all 64 bits.
    """
    ball = _ball(max_bits // 2)
    half = [F.shiftrightunsigned("print", HALF), F.col("print").bitwiseAND((1 << HALF) - 1)]
    table = prints.select("print", F.posexplode(F.array(*half)).alias("part", "value"))
    probes = table.select(F.col("print").alias("src"), F.col("part"), F.explode(F.transform(
        F.array(*map(F.lit, ball)), lambda flip: F.col("value").bitwiseXOR(flip))).alias("value"))
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("print"))) <= max_bits
    return (probes.join(table, ["part", "value"]).where((F.col("src") < F.col("print")) & close)
            .select("src", F.col("print").alias("dst")).distinct())


def _ball(radius: int) -> list[int]:
    masks = {0}
    for _ in range(radius):
        masks |= {m ^ (1 << bit) for m in masks for bit in range(HALF)}
    return sorted(masks)


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, width: int,
                          max_bits: int) -> DataFrame:
    """(id, print, component) for every row of ``docs``.

    ``component`` is the smallest id that a row reaches over links of at most
    ``max_bits`` differing bits. Copies share a fingerprint and are compared
    once. Null and wordless texts have fingerprint 0, linked like any other.
    Null ids keep their row and are named only where a group has no other id.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint_column(text_col, width).alias("print")), "simhash")
    classes = prints.groupBy("print").agg(F.min("id").alias("first"))
    labels = component_labels(near_pairs(classes.select("print"), max_bits))
    linked = stored(classes.join(labels.withColumnRenamed("id", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("label")), "simhash-groups")
    tops = linked.groupBy("label").agg(F.min("first").alias("component"))
    return prints.join(linked.join(tops, "label").select("print", "component"), "print").select(
        "id", "print", "component")


def one_per_group(docs: DataFrame, id_col: str, text_col: str, width: int, max_bits: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: its smallest id.

    All columns stay as they are. Rows that repeat an id are one document, of
    which one row stays; rows without an id can't be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, width, max_bits)
    kept = groups.select(F.col("component").alias("kept__id")).distinct()
    rows = docs.select(F.col(id_col).alias("kept__id"), F.struct("*").alias("row"))
    known = rows.join(kept, "kept__id", "left_semi").dropDuplicates(["kept__id"])
    return known.union(rows.where(F.col("kept__id").isNull())).select("row.*")
