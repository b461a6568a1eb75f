"""The raw zone: whole JSON responses as they were saved, in a table that only grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.sources.landing import unwrap_payload

# The parts of a search response that its posts and users are listed from.
RESPONSE = """data array<struct<id:string,created_at:string,text:string>>,
    includes struct<users:array<struct<id:string,created_at:string,description:string>>>"""


def read_responses(spark: SparkSession, path: str, one_per_file: bool = False) -> DataFrame:
    """(response): the text of each saved response, one a line or one a file. Blank lines are none."""
    texts = spark.read.text(path, wholetext=one_per_file).withColumnRenamed("value", "response")
    return texts.where(F.trim("response") != "")


def land_responses(responses: DataFrame, zone: str) -> None:
    """Append every response to the table at ``zone``: landing time, content hash and the text itself.

    Nothing is parsed away, so fields that no job reads yet are kept. The hash
    ignores the order of keys and the space between them. Text that isn't JSON
    is landed too, hashed as it is.
    """
    content = F.coalesce(F.to_json(F.try_parse_json("response")), F.col("response"))
    responses.select(F.current_timestamp().alias("emitted_at"), F.sha2(content, 256).alias("payload_hash"),
                     F.col("response").alias("payload")).write.mode("append").parquet(zone)


def landed_responses(spark: SparkSession, zone: str, schema: T.DataType | str = RESPONSE) -> DataFrame:
    """The landed responses with ``payload`` read as ``schema``; what isn't JSON has null fields.

    With the full type of a search page, this is the table that the page operators take.
    """
    return spark.read.parquet(zone).withColumn("payload", F.from_json("payload", schema))


def posts_and_users(landed: DataFrame) -> DataFrame:
    """One row for each post and each included user of every landed response; null elements are none."""
    def items(kind: str, text: str):
        return lambda x: F.struct(F.lit(kind).alias("kind"), x["id"].alias("id"), x["created_at"].alias("created_at"),
                                  x[text].alias("text"))
    none = F.array().cast("array<struct<kind:string,id:string,created_at:string,text:string>>")
    found = F.concat(*(F.coalesce(F.transform(F.filter(rows, lambda x: x.isNotNull()), items(kind, text)), none)
                       for rows, kind, text in (("data", "post", "text"), ("includes.users", "user", "description"))))
    return unwrap_payload(landed).select("payload_hash", F.inline(found))
