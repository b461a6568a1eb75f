"""The landing zone: raw tables as the ingestion jobs store them.

Each landed table is one Parquet table (a file or a folder of files) named
after the landing: ``export_rows`` (flat export records), ``api_pages``
(nested search response pages), ``search_records`` (basic search records),
``post_labels`` (human annotations) and ``keyword_runs`` (configured runs).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.session import found_paths

LANDED_TABLES = ("export_rows", "api_pages", "search_records", "post_labels",
                 "keyword_runs")

# Payload columns of one flat export record, in export order.
FLAT_PAYLOAD_COLUMNS = [
    "status_id", "user_id", "created_at", "lang", "text", "source", "status_url",
    "is_retweet", "reply_to_status_id", "retweet_count", "favorite_count", "name",
    "screen_name", "description", "location", "followers_count", "friends_count",
    "statuses_count", "listed_count", "favourites_count", "verified",
    "account_created_at", "profile_image_url", "mentions_user_id",
    "mentions_screen_name", "urls_url", "urls_expanded_url", "hashtags",
    "media_t_co", "ext_media_url", "reply_to_screen_name", "retweet_status_id",
    "place_full_name", "country_code", "display_text_width", "quoted_verified",
]
ENVELOPE_COLUMNS = ["emitted_at", "payload_hash"]


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a landed table under ``root``.

    A ``name.parquet`` file or folder is preferred; a bare ``name`` folder
    is accepted too.
    """
    root = root.rstrip("/")
    whole = f"{root}/{name}.parquet"
    bare = not found_paths(spark, whole) and found_paths(spark, f"{root}/{name}")
    return f"{root}/{name}" if bare else whole


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source wants a folder or a glob; a single file is turned into
    a one-file glob by bracketing its last character.
    """
    return f"{path[:-1]}[{path[-1]}]" if found_paths(spark, path, only_files=True) else path


def read_landed(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                **options: str) -> DataFrame:
    """Full scan of one landed table (column pruning and filters push down)."""
    return spark.read.format(fmt).options(**options).load(table_path(spark, root, name))


@dataclass
class Landing:
    """Lazy handles on the landed tables under one root folder.

    Post times are UTC instants and reports bucket them by UTC day and
    hour, so opening a landing pins the session time zone to UTC.
    """

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    @property
    def export_rows(self) -> DataFrame:
        return self.table("export_rows")

    @property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @property
    def search_records(self) -> DataFrame:
        return self.table("search_records")

    @property
    def post_labels(self) -> DataFrame:
        return self.table("post_labels")

    @property
    def keyword_runs(self) -> DataFrame:
        return self.table("keyword_runs")

    def path(self, name: str) -> str:
        return table_path(self.spark, self.root, name)


def read_search_pages(spark: SparkSession, path: str, schema=None, multi_line: bool = False) -> DataFrame:
    """Saved search responses as JSON (one page or one basic record per line).

    Pass the declared schema (for example ``api_pages`` payload's type) to
    skip inference; nested arrays and structs are read as such.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def unwrap_payload(landed: DataFrame, payload: str = "payload") -> DataFrame:
    """Lift the fields of an enveloped record's payload struct to the top."""
    others = [c for c in landed.columns if c != payload]
    return landed.select(*others, f"{payload}.*")


def land_records(records: DataFrame, emitted_at=None) -> DataFrame:
    """Wrap records as landed documents: payload, content hash, emit time.

    The hash is SHA-256 of the record's JSON form, so identical records
    land with identical hashes and a re-landed record can be recognised.
    """
    payload = F.struct(*[F.col(c) for c in records.columns])
    stamp = F.current_timestamp() if emitted_at is None else F.lit(emitted_at).cast("timestamp")
    return records.select(
        stamp.alias("emitted_at"),
        F.sha2(F.to_json(payload), 256).alias("payload_hash"),
        payload.alias("payload"),
    )
