"""Validation of landed export records with a quarantine.

Each rule is a boolean expression naming a failure. A record's failures
are collected into an array in one pass; records with none pass on
unchanged, the others go to quarantine with the rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.timeparse import parse_created_at


def export_rules() -> dict[str, Column]:
    """Rule name -> failing condition, for flat export records."""
    return {
        "missing_user_id": F.col("user_id").isNull() | (F.btrim(F.col("user_id"), F.lit(" ")) == ""),
        "missing_text": F.col("text").isNull(),
        "bad_created_at": F.col("created_at").isNull() | parse_created_at("created_at").isNull(),
        "missing_language": F.col("lang").isNull(),
    }


def check_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``df`` with ``failed_rules``: names of the rules each row fails."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return df.withColumn("failed_rules", F.filter(names, lambda x: x.isNotNull()))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
    quarantine = checked.where(F.size("failed_rules") > 0)
    return valid, quarantine


def failure_counts(checked: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows failing each rule (a row failing two counts under both), zeros included."""
    counts = checked.agg(*[F.count_if(F.array_contains("failed_rules", name)).alias(name)
                           for name in rules])
    return counts.unpivot([], list(rules), "rule", "rows")
