"""The command line runs a job over a dataset root and writes or shows it."""

import os

from revlens.__main__ import available, main


def test_every_job_is_listed():
    names = available()
    assert {"top_categories", "business_scorecard", "stream_top_words", "report_suite"} <= set(names)


def test_writes_a_report(spark, roots, scratch, capsys):
    out = os.path.join(scratch, "states")
    main(["top_states_by_businesses", roots["odd"], "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5
    main(["top_states_by_businesses", roots["odd"], "--show", "2"])
    assert "merchant_count" in capsys.readouterr().out


def test_json_tables_with_another_column_name_are_landed_and_reported(spark, roots, scratch):
    from revlens.plans import reports

    raw, landed = os.path.join(scratch, "raw"), os.path.join(scratch, "landed")
    for table in ("business", "review", "reviewer", "checkin", "tip"):
        rows = spark.read.parquet(f"{roots['odd']}/{table}.parquet").withColumnRenamed("member_since", "signed_up")
        rows.write.json(f"{raw}/{table}.json")
    given = ["--fmt", "json", "--column", "member_since=signed_up"]
    want = reports.users_per_year(spark, roots["odd"]).collect()
    main(["users_per_year", raw, *given, "--out", f"{scratch}/from_json"])
    assert sorted(spark.read.parquet(f"{scratch}/from_json").collect(), key=str) == sorted(want, key=str)
    main(["ingest_raw_tables", raw, *given, "--to", landed])
    main(["users_per_year", landed, "--landed", "--out", f"{scratch}/from_landed"])
    assert sorted(spark.read.parquet(f"{scratch}/from_landed").collect(), key=str) == sorted(want, key=str)
