"""Typed access to the tables under a dataset root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens import schemas, sources
from revlens.sources import files


class Tables:
    """Loads the typed tables of one dataset root; every accessor is lazy.

    fmt is parquet or json (JSON Lines); delivered maps columns to the names that
    the files give them, such as {"member_since": "signed_up"}.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", delivered: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.delivered = delivered

    def path(self, name: str) -> str:
        return sources.table_path(self.root, name, self.fmt)

    def raw(self, name: str) -> DataFrame:
        return sources.read_raw(self.spark, self.path(name), schemas.RAW_SCHEMAS[name], self.fmt, self.delivered)

    def business(self) -> DataFrame:
        return sources.load_business(self.spark, self.path("business"), self.fmt, delivered=self.delivered)

    def reviews(self) -> DataFrame:
        return sources.load_reviews(self.spark, self.path("review"), self.fmt, delivered=self.delivered)

    def users(self) -> DataFrame:
        return sources.load_reviewers(self.spark, self.path("reviewer"), self.fmt, delivered=self.delivered)

    def checkins(self) -> DataFrame:
        return sources.load_checkins(self.spark, self.path("checkin"), self.fmt, delivered=self.delivered)

    def tips(self) -> DataFrame:
        return sources.load_tips(self.spark, self.path("tip"), self.fmt, delivered=self.delivered)

    def tip_rows(self) -> DataFrame:
        """Tips as delivered, for telling exact repeats from tips that only parse alike."""
        return self.raw("tip")

    def lexicon(self) -> DataFrame:
        return sources.load_lexicon(self.spark, self.path("lexicon"), self.fmt, delivered=self.delivered)

    def stopwords(self) -> DataFrame:
        return sources.load_stopwords(self.spark, self.path("stopword"), self.fmt, delivered=self.delivered)

    def typed(self) -> dict[str, DataFrame]:
        """The five typed tables under their SQL names."""
        return {
            "business": self.business(),
            "review": self.reviews(),
            "user": self.users(),
            "checkin": self.checkins(),
            "tip": self.tips(),
        }

    def to_land(self) -> dict[str, DataFrame]:
        """The typed tables as they are landed: tips also keep their date text."""
        return {**self.typed(), "tip": sources.normalise_tips(self.raw("tip"), date_text=True)}


class LandedTables(Tables):
    """Typed tables landed by ingest_raw_tables or erase_users under <root>/<dataset>.

    Reports read the typed Parquet directly, so text dates, lists and packed
    check-ins are parsed once at landing instead of in every report. The word
    lists are read from <words_root> (a raw dataset root) when given.
    """

    def __init__(self, spark: SparkSession, root: str, words_root: str | None = None):
        super().__init__(spark, root)
        self.words_root = words_root

    def _landed(self, dataset: str, schema) -> DataFrame:
        folder = files.committed(self.spark, f"{self.root.rstrip('/')}/{dataset}")
        return self.spark.read.schema(schema).parquet(folder)

    def business(self) -> DataFrame:
        return self._landed("business", schemas.BUSINESS)

    def reviews(self) -> DataFrame:
        return self._landed("review", schemas.REVIEW)

    def users(self) -> DataFrame:
        return self._landed("user", schemas.USER)

    def checkins(self) -> DataFrame:
        return self._landed("checkin", schemas.CHECKIN)

    def tips(self) -> DataFrame:
        return self._landed("tip", schemas.TIP)

    def tip_rows(self) -> DataFrame:
        return self._landed("tip", schemas.LANDED_TIP)

    def to_land(self) -> dict[str, DataFrame]:
        return {**self.typed(), "tip": self.tip_rows()}

    def lexicon(self) -> DataFrame:
        return Tables(self.spark, self._words()).lexicon()

    def stopwords(self) -> DataFrame:
        return Tables(self.spark, self._words()).stopwords()

    def _words(self) -> str:
        if not self.words_root:
            raise ValueError("no words_root given for the lexicon and stop-word tables")
        return self.words_root


class CatalogTables(LandedTables):
    """Typed tables registered in the session's catalog as <prefix><dataset>."""

    def __init__(self, spark: SparkSession, prefix: str = "", words_root: str | None = None):
        super().__init__(spark, prefix, words_root)

    def _landed(self, dataset: str, schema) -> DataFrame:
        table = self.spark.table(f"{self.root}{dataset}")
        return table.select(*[name for name in schema.fieldNames() if name in table.columns])


def open_tables(spark: SparkSession, root: str | Tables) -> Tables:
    """The tables of a dataset root of raw Parquet files, or the given tables as they are."""
    return root if isinstance(root, Tables) else Tables(spark, root)
