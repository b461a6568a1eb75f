"""Declared schemas of the clean zone and the warehouse, and label sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Label sets of the four classifiers, as the dashboards show them.
SENTIMENTS = ["positive", "neutral", "negative"]
EMOTIONS = ["optimism", "joy", "sadness", "anger"]
TOPICS = [
    "arts_&_culture", "business_&_entrepreneurs", "celebrity_&_pop_culture",
    "diaries_&_daily_life", "family", "fashion_&_style", "film_tv_&_video",
    "fitness_&_health", "food_&_dining", "gaming", "learning_&_educational",
    "music", "news_&_social_concern", "other_hobbies", "relationships",
    "science_&_technology", "sports", "travel_&_adventure", "youth_&_student_life",
]
ENTITIES = ["corporation", "creative_work", "event", "group", "location",
            "person", "product"]
LABEL_SETS = {"sentiment": SENTIMENTS, "emotion": EMOTIONS, "topic": TOPICS,
              "entity": ENTITIES}

RUN_COLUMNS = ["source", "search_query"]

# Clean post shape shared by both sources; flat exports lack reply and
# quote counters, which stay null.
CLEAN_POST_COLUMNS = [
    ("tweet_id", "string"), ("source", "string"), ("search_query", "string"),
    ("user_id", "string"), ("created_at", "string"), ("language", "string"),
    ("text", "string"), ("retweet_count", "int"), ("reply_count", "int"),
    ("like_count", "int"), ("quote_count", "int"),
]
FLAT_POST_COLUMNS = [c for c in CLEAN_POST_COLUMNS
                     if c[0] not in ("reply_count", "quote_count")]

USER_COLUMNS = [
    ("user_id", "string"), ("name", "string"), ("username", "string"),
    ("description", "string"), ("followers_count", "int"),
    ("following_count", "int"), ("tweet_count", "int"), ("listed_count", "int"),
]

# Warehouse tables. Every table carries the run columns, which are its
# partition columns, so one run can be reloaded without touching others.
WAREHOUSE_TABLES: dict[str, list[tuple[str, str]]] = {
    "tweets": [
        ("tweet_id", "string"), ("user_id", "string"),
        ("created_at", "timestamp"), ("language", "string"), ("text", "string"),
        ("retweet_count", "int"), ("reply_count", "int"), ("like_count", "int"),
        ("quote_count", "int"), ("sentiment", "string"), ("emotion", "string"),
        ("topic", "string"), ("entity", "string"),
    ],
    "users": USER_COLUMNS,
    "mentions": [("tweet_id", "string"), ("user_id", "string"), ("username", "string")],
    "annotations": [("tweet_id", "string"), ("type", "string"), ("annotation", "string")],
    "context_annotations": [("tweet_id", "string"), ("domain", "string"), ("entity", "string")],
    "urls": [("tweet_id", "string"), ("display_url", "string")],
    "hashtags": [("tweet_id", "string"), ("tag", "string")],
}


def ddl(columns: list[tuple[str, str]]) -> str:
    """``name type, ...`` for a column list."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(ddl(columns))


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Pick and order the declared columns in their declared types.

    Absent columns become typed nulls and extra columns are dropped.
    Values that do not fit the declared type become null rather than
    failing the job (``try_cast``).
    """
    present = set(df.columns)
    out: list[Column] = []
    for name, dtype in columns:
        if name in present:
            out.append(F.col(name).try_cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)
