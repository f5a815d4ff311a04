"""Partner feed parsing against Python's own CSV reader."""

from __future__ import annotations

import csv

from starmart.contract import FIELDS, NA_TOKENS
from starmart.plans import feeds
from tests.test_functions import BASE, rows_df


def _python_parse(spark, folder):
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet").toPandas()
    records, drift = {}, {}
    for name, grp in lines.groupby("file_name"):
        grp = grp.sort_values("line_no")
        parsed = {int(n): next(csv.reader([l.rstrip("\r")])) if l.rstrip("\r") else [""]
                  for n, l in zip(grp.line_no, grp.line)}
        header = parsed[0]
        data = {n: f for n, f in parsed.items() if n > 0}
        bad = sum(1 for f in data.values() if len(f) != len(header))
        drift[name] = (sorted(set(FIELDS) - set(header)), sorted(set(header) - set(FIELDS)), len(data), bad)
        for n, f in data.items():
            if len(f) == len(header):
                row = dict(zip(header, f))
                records[(name, n)] = tuple(
                    None if (row.get(c) is None or row.get(c) in NA_TOKENS) else row.get(c) for c in FIELDS)
    return records, drift


def test_feed_ingest_and_drift(spark, sf001):
    want_records, want_drift = _python_parse(spark, sf001)
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in FIELDS)
           for r in feeds.csv_feed_ingest(spark, sf001).collect()}
    assert got == want_records
    drift = {r["file_name"]: (list(r["missing"]), list(r["extra"]), r["data_lines"], r["malformed"])
             for r in feeds.feed_schema_drift(spark, sf001).collect()}
    assert drift == want_drift


def test_every_unified_record_is_accounted_for(spark, sf001):
    valid = feeds.unified_sales_ingest(spark, sf001).groupBy("source").count().collect()
    rejects = feeds.unified_rejects(spark, sf001).collect()
    audit = {r.source: r for r in feeds.dedup_audit_by_source(spark, sf001).collect()}
    assert set(audit) == {"drop", "feed"} and audit["drop"].dropped_other_source == 0
    assert audit["drop"].records == spark.read.parquet(f"{sf001}/sales_raw.parquet").count()
    assert audit["feed"].records == feeds.csv_feed_ingest(spark, sf001).count()
    for source, row in audit.items():
        assert row.records == row.valid + row.rejected + row.dropped_same_source + row.dropped_other_source
        assert row.rejected == sum(r.source == source for r in rejects)
    assert {r["source"]: r["count"] for r in valid} == {s: r.valid for s, r in audit.items()}
    assert all(r.errors == sorted(set(r.errors)) and r.errors for r in rejects)


def test_rejects_of_both_sources_are_stored_with_raw_values(spark, tmp_path):
    # Made-up records: the second drop row repeats the first, and the feed repeats it with a bad price.
    drops = rows_df(spark, [{"order_id": "1"}, {"order_id": " 1 "}, {"order_id": "2", "quantity": "0"}])
    good = [{**BASE, "order_id": "3"}[f] for f in FIELDS]
    bad = [{**BASE, "order_id": "4", "unit_price": "-1"}[f] for f in FIELDS]
    copy = [{**BASE, "order_id": "1", "unit_price": "-1"}[f] for f in FIELDS]
    lines = spark.createDataFrame([("f.csv", i, ",".join(row)) for i, row in enumerate([FIELDS, good, bad, copy])],
                                  "file_name string, line_no int, line string")
    got = feeds.load_unified(spark, drops, lines, f"{tmp_path}/unified").collect()
    assert sorted((r.source, r.order_id, r.is_valid, list(r.errors)) for r in got) == [
        ("drop", "1", True, []), ("drop", "2", False, ["quantity_not_positive"]),
        ("feed", "3", True, []), ("feed", "4", False, ["negative:unit_price"])]
    assert {r.order_id: r.raw and r.raw.unit_price for r in got}["4"] == "-1"
