"""Landing jobs: ingest, merge and quarantine write complete folders and rerun safely."""

import json
import os

import pytest
from pyspark.sql import functions as F
from revlens.plans import reports
from revlens.plans.tables import Tables
from revlens.sources import catalog
from tests.compare import assert_same


def test_register_tables_replaces(spark, roots):
    t = Tables(spark, roots["odd"])
    first = {r.table_name: r.row_count for r in catalog.register_tables(t.typed(), "t_").collect()}
    second = {r.table_name: r.row_count for r in catalog.register_tables(t.typed(), "t_").collect()}
    assert first == second
    assert first["t_checkin"] == t.checkins().count()
    assert spark.sql("SELECT count(*) FROM t_review").first()[0] == t.reviews().count()
    assert spark.sql("SELECT count(*) FROM t_user").first()[0] == t.users().count()


def test_loaders_keep_row_counts(spark, roots):
    for name, table in [("business", "business"), ("reviews", "review"), ("users", "reviewer"), ("tips", "tip")]:
        t = Tables(spark, roots["odd"])
        assert getattr(t, name)().count() == t.raw(table).count()
    t = Tables(spark, roots["odd"])
    raw = t.raw("checkin")
    expected = raw.select(
        F.sum(F.when(F.col("date").isNull() | (F.col("date") == ""), 1)
              .otherwise(F.size(F.split("date", ",")))).alias("n")
    ).first()[0]
    assert t.checkins().count() == expected


def test_report_suite_holds_the_rows_of_every_report(spark, roots):
    """All but the sources and the jobs that land tables; models are fitted anew, so only what they describe is compared."""
    from collections import defaultdict

    no_reports = {"register_tables", "ingest_raw_tables", "review_upsert", "review_quarantine", "report_suite",
                  "land_json_lines", "review_search", "business_recommender"}
    names = {n for n, job in vars(reports).items() if getattr(job, "__module__", "") == reports.__name__}
    names -= no_reports | {n for n in names if n.startswith("load_")}
    fitted = {"review_sentiment_classifier": ["review_id", "label"], "review_topic_clusters": ["topic", "rank"]}

    found = defaultdict(list)
    for row in reports.report_suite(spark, roots["odd"]).collect():
        found[row.report].append(row.record)
    assert set(found) == names
    for name in names:
        own = getattr(reports, name)(spark, roots["odd"])
        records = spark.createDataFrame([(r,) for r in found[name]], "record string")
        back = records.select(F.from_json("record", own.schema).alias("r")).select("r.*")
        columns = fitted.get(name, own.columns)
        assert_same(back.select(columns).collect(), own.select(columns).collect(), False, name)
        keys = {tuple(json.loads(r)) for r in found[name]}
        assert keys <= {tuple(own.columns)}, name
