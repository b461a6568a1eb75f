"""Reference SQL of the queries whose result can be stated exactly.

Each ``<query>.sql`` file beside this module states, in DuckDB SQL over
the landed tables registered as views under their own names, what the
query of that name returns. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources

from postsift.functions.timeparse import PARSE_CREATED_AT_DUCKDB


def parse_sql(column: str) -> str:
    return PARSE_CREATED_AT_DUCKDB.format(c=column)


# Shared definitions: report posts (clean posts of all flat runs with the
# parsed post time), users of all flat runs and the current human labels.
SNIPPETS = {
    "REPORT_POSTS": """
  SELECT DISTINCT e.status_id AS tweet_id, k.source, k.search_query, e.user_id, e.created_at,
         e.lang AS language, e.text, e.retweet_count, e.favorite_count AS like_count
  FROM export_rows e JOIN keyword_runs k ON e.stream = k.stream AND k.format = 'flat'
""",
    "CURRENT_LABELS": """
  SELECT status_id AS tweet_id, sentiment, emotion, topic, entity FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY labelled_at DESC, annotator ASC) AS rn
    FROM post_labels) WHERE rn = 1
""",
}


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for key, body in SNIPPETS.items():
        text = text.replace("{{%s}}" % key, body)
    for key, name in (("USERS", "users_across_runs"), ("SPLIT_MENTIONS", "flat_split_mentions"),
                      ("API_ANNOTATIONS", "api_clean_annotations"),
                      ("API_CONTEXT", "api_clean_context_annotations"),
                      ("FLAT_POSTS", "flat_clean_posts"), ("FLAT_MENTIONS", "flat_clean_mentions"),
                      ("FLAT_URLS", "flat_clean_urls"), ("FLAT_HASHTAGS", "flat_clean_hashtags"),
                      ("API_RUN_POSTS", "filter_language"), ("API_POSTS", "api_clean_posts"), ("FLAT_USERS", "flat_clean_users"),
                      ("API_USERS", "api_clean_users"), ("API_MENTIONS", "api_clean_mentions"),
                      ("API_URLS", "api_clean_urls"), ("API_HASHTAGS", "api_clean_hashtags")):
        if "{{%s}}" % key in text:
            text = text.replace("{{%s}}" % key, resources.files(__package__).joinpath(
                f"{name}.sql").read_text())
    return text.replace("{{PARSE_CREATED_AT}}", parse_sql("created_at"))


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
