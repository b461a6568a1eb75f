"""Parsing of raw post times.

Exactly two layouts are accepted, as the loaders always have:
``yyyy-M-d'T'H:m:s.<1-9 fraction digits>Z`` and ``yyyy-M-d H:m:s``, each
field one or two digits (four for the year). Anything else, including the
same layouts padded with spaces, impossible dates such as 30 February, ISO
text without a fraction and RFC-822 style dates, parses to null. Results
are UTC instants truncated to the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# The two accepted layouts as anchored regular expressions (\A and \z so
# that a trailing line break does not match).
ISO_FRACTION_LAYOUT = r"\A(\d{4}-\d{1,2}-\d{1,2})T(\d{1,2}:\d{1,2}:\d{1,2})\.\d{1,9}Z\z"
PLAIN_LAYOUT = r"\A\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"
PARSE_PATTERN = "yyyy-M-d H:m:s"


def parse_created_at(raw: Column | str) -> Column:
    """Timestamp of a raw post time, or null when it fits neither layout."""
    c = F.col(raw) if isinstance(raw, str) else raw
    candidate = (F.when(c.rlike(ISO_FRACTION_LAYOUT),
                        F.regexp_replace(c, ISO_FRACTION_LAYOUT, "$1 $2"))
                 .when(c.rlike(PLAIN_LAYOUT), c))
    return F.try_to_timestamp(candidate, F.lit(PARSE_PATTERN))


def with_post_time(df: DataFrame, raw: str = "created_at", out: str = "post_time",
                   observation: Observation | None = None) -> DataFrame:
    """Add the parsed time; optionally count unparseable values.

    The count is an ``Observation`` gathered while the data is written, so
    it costs no extra pass: ``unparsed`` counts non-null raw values that
    did not parse and ``missing`` counts null raw values.
    """
    df = df.withColumn(out, parse_created_at(raw))
    if observation is not None:
        df = df.observe(
            observation,
            F.count_if(F.col(raw).isNotNull() & F.col(out).isNull()).alias("unparsed"),
            F.count_if(F.col(raw).isNull()).alias("missing"),
            F.count(F.lit(1)).alias("rows"),
        )
    return df


# DuckDB statement of the same rule, used by tests as an independent check.
PARSE_CREATED_AT_DUCKDB = r"""
CASE
  WHEN regexp_full_match({c}, '(\d{{4}}-\d{{1,2}}-\d{{1,2}})T(\d{{1,2}}:\d{{1,2}}:\d{{1,2}})\.\d{{1,9}}Z')
    THEN try_strptime(regexp_replace({c}, '^(\d{{4}}-\d{{1,2}}-\d{{1,2}})T(\d{{1,2}}:\d{{1,2}}:\d{{1,2}})\.\d{{1,9}}Z$', '\1 \2'), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({c}, '\d{{4}}-\d{{1,2}}-\d{{1,2}} \d{{1,2}}:\d{{1,2}}:\d{{1,2}}')
    THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
END
"""
