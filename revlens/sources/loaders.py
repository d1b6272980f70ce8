"""Typed loaders for the five review-platform tables and the two word lists.

Each loader reads with a declared schema (no inference pass over the data) and
then applies a normalise_* step. The normalise_* steps are separate so that a
raw DataFrame from any other source, or a catalog table, gets the same typing.

Paths may name JSON Lines or Parquet, as a file, a folder or a glob, on any
Hadoop-compatible file system. The format is taken from the path suffix unless
given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from revlens import schemas
from revlens.functions.parsing import parse_list, parse_wallclock, split_visits

_JSON_SUFFIXES = (".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz")


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Path of a table under a dataset root laid out as <root>/<table>.<fmt>."""
    return f"{root.rstrip('/')}/{table}.{fmt}"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "json" if path.lower().endswith(_JSON_SUFFIXES) else "parquet"


def read_raw(
    spark: SparkSession, path: str, schema, fmt: str | None = None, delivered: dict[str, str] | None = None, **options
) -> DataFrame:
    """Read raw rows with a declared schema.

    delivered maps columns of the schema to the names they have in the files,
    for deliveries that name a column differently.

    JSON defaults to PERMISSIVE mode, so a malformed line becomes a row of nulls;
    pass mode='FAILFAST' to raise instead.
    """
    fmt = _format_of(path, fmt)
    delivered = {ours: theirs for ours, theirs in (delivered or {}).items() if ours in schema.fieldNames()}
    named = StructType([StructField(delivered.get(f.name, f.name), f.dataType, f.nullable) for f in schema.fields])
    reader = spark.read.schema(named)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    rows = reader.options(**options).format(fmt).load(path)
    return rows.withColumnsRenamed({theirs: ours for ours, theirs in delivered.items()})


def normalise_business(raw: DataFrame) -> DataFrame:
    """Raw business rows to typed rows: only categories changes, to an array."""
    return raw.select(
        *[
            parse_list("categories").alias("categories") if f.name == "categories" else F.col(f.name)
            for f in schemas.RAW_BUSINESS.fields
        ]
    )


def normalise_reviews(raw: DataFrame) -> DataFrame:
    """Raw review rows to typed rows with the date parsed as a wall-clock time."""
    return raw.select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
        parse_wallclock("date").alias("date"),
    )


def normalise_reviewers(raw: DataFrame) -> DataFrame:
    """Raw user rows to typed users: joined_at parsed, friends and elite as lists."""
    return raw.select(
        "user_id", "name", "review_count",
        parse_wallclock("member_since").alias("joined_at"),
        "useful", "funny", "cool", "fans",
        parse_list("friends").alias("friends"),
        parse_list("elite").alias("elite"),
        "average_stars",
    )


def normalise_checkins(raw: DataFrame) -> DataFrame:
    """Packed check-in rows to one row per visit, with the visit time parsed."""
    visits = raw.select("business_id", F.explode(split_visits("date")).alias("item"))
    return visits.select("business_id", parse_wallclock("item").alias("date"))


def normalise_tips(raw: DataFrame, date_text: bool = False) -> DataFrame:
    """Raw tip rows to typed tips with the date parsed; date_text keeps the delivered date beside it."""
    kept = [F.col("date").alias("date_text")] if date_text else []
    return raw.select(
        "user_id", "business_id", "text", parse_wallclock("date").alias("date"), "compliment_count", *kept
    )


def load_business(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    return normalise_business(read_raw(spark, path, schemas.RAW_BUSINESS, fmt, **options))


def load_reviews(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    return normalise_reviews(read_raw(spark, path, schemas.RAW_REVIEW, fmt, **options))


def load_reviewers(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    return normalise_reviewers(read_raw(spark, path, schemas.RAW_REVIEWER, fmt, **options))


def load_checkins(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    return normalise_checkins(read_raw(spark, path, schemas.RAW_CHECKIN, fmt, **options))


def load_tips(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    return normalise_tips(read_raw(spark, path, schemas.RAW_TIP, fmt, **options))


def load_lexicon(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    return read_raw(spark, path, schemas.LEXICON, fmt, **options)


def load_stopwords(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    return read_raw(spark, path, schemas.STOPWORD, fmt, **options)
