"""Human annotations: the current label of each post."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postsift.functions.ordering import best_row

LABEL_TASKS = ["sentiment", "emotion", "topic", "entity"]


def current_labels(post_labels: DataFrame) -> DataFrame:
    """Per post, its annotation row with the latest ``labelled_at``.

    Ties go to the smallest annotator. The four labels come from that one
    row, even when some of them are null there.
    """
    best = best_row(post_labels, ["status_id"],
                    [("labelled_at", "desc"), ("annotator", "asc")],
                    carry=LABEL_TASKS)
    return best.withColumnRenamed("status_id", "tweet_id")


def labelled_rows(report_posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Report post rows whose post has a current label, with the labels."""
    return report_posts.join(labels, "tweet_id", "inner")
