import csv
import datetime as dt
import decimal
import os
import re

import pandas as pd
import pytest

from orderlens.operators import customers, profiling, reference_sql
from orderlens.plans import ingest_jobs as ij
from orderlens.session import new_work_dir
from orderlens.sources import csv_extract, tables
from tests.oracle import assert_matches

FEED = [
    ("feed_late_rows", ij.feed_late_rows),
    ("feed_validation", ij.feed_validation),
    ("feed_dedup", ij.feed_dedup_table),
    ("feed_merge_into_order_lines", ij.feed_merge_into_order_lines),
]


@pytest.mark.parametrize("name,job", FEED, ids=[n for n, _ in FEED])
def test_feed_job_matches_sql_on_odd_tables(spark, odd, name, job):
    assert_matches(job(spark, odd), reference_sql(name), odd)


def test_merge_rerun_appends_nothing(spark, sf001):
    path = new_work_dir(spark, "merge_test")
    first = ij.feed_merge_into_order_lines(spark, sf001, path).count()
    assert first > 0
    assert ij.feed_merge_into_order_lines(spark, sf001, path).count() == 0
    assert spark.read.parquet(path).count() == first


def test_validation_stores_clean_and_quarantined_rows(spark, odd, tmp_path):
    result = {r.delivery_id: r.reason for r in ij.feed_validation(spark, odd, str(tmp_path)).collect()}
    clean, bad = (spark.read.parquet(str(tmp_path / part)) for part in ("clean", "quarantine"))
    assert clean.columns == tables.order_line_feed(spark, odd).columns
    assert clean.count() + bad.count() == tables.order_line_feed(spark, odd).count()
    assert {r.delivery_id for r in clean.collect()} == {d for d, reason in result.items() if reason is None}
    assert all(r.reason and r.reason == result[r.delivery_id] for r in bad.collect())


def test_value_report_writes_every_output(spark, odd, tmp_path):
    lifetime = ij.customer_value_report(spark, odd, str(tmp_path))
    lines = spark.read.parquet(str(tmp_path / "typed")).drop("file_name", "line_no")
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == ij.order_csv_rejects(spark, odd).count() > 0
    expected = {
        "customer_lifetime": lifetime,
        "column_quality_summary": profiling.column_quality_summary(lines),
        "cvi_by_territory": customers.cvi_by(lines, "territory"),
        "cvi_by_product_line": customers.cvi_by(lines, "product_line", label_missing=False, drop_missing=True),
    }
    for name, rows in expected.items():
        written = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / name))
        assert written.columns == rows.columns
        assert sorted(str(r[0]) for r in written.collect()) == sorted(str(r[0]) for r in rows.collect())
        assert written.count() > 0


# A brute-force reading of the extract lines with Python's csv module.
def _parse_expected(base_dir):
    raw = pd.read_parquet(os.path.join(base_dir, "order_csv_lines.parquet"))
    accepted, rejected = [], []
    types = csv_extract.TYPED_COLUMNS
    for file_name, line_no, line in raw.itertuples(index=False):
        text = bytes(line).decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        if line_no == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) > 25:
            rejected.append((file_name, line_no, len(fields), text))
            continue
        fields += [None] * (25 - len(fields))
        row = [file_name, line_no]
        for name, f in zip(tables.ORDER_LINE_COLUMNS, fields):
            if f is None or f in csv_extract.NULL_TOKENS:
                row.append(None)
            elif name == "order_date":
                m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", f)
                try:
                    row.append(dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5])) if m else None)
                except ValueError:
                    row.append(None)
            elif name in types:
                try:
                    if types[name].startswith("decimal"):
                        row.append(float(decimal.Decimal(f.strip()).quantize(decimal.Decimal("0.01"))))
                    else:
                        row.append(int(f.strip()))
                except (ValueError, decimal.InvalidOperation):
                    row.append(None)
            else:
                row.append(f)
        accepted.append(tuple(row))
    return accepted, rejected


def _norm(v):
    return float(v) if isinstance(v, decimal.Decimal) else v


def test_csv_ingest_matches_python_csv_reader(spark, odd):
    expected, rejected = _parse_expected(odd)
    got = [tuple(_norm(v) for v in r) for r in ij.order_csv_ingest(spark, odd).collect()]
    key = lambda r: (r[0], r[1])
    assert sorted(got, key=key) == sorted(expected, key=key)
    rej = sorted(tuple(r) for r in ij.order_csv_rejects(spark, odd).collect())
    assert rej == sorted(rejected)
    assert len(rejected) > 0


def test_dirty_csv_lines(spark):
    # Made-up extract lines for the test: NA token, Latin-1 letter, a short line, an
    # over-long line and a quoted field with a comma and doubled quotes.
    lines = ["h", "1,NA,café", "2,x", "3,x,y,z", '4,,"p, ""q"""', "", "5,y\r"]
    raw = spark.createDataFrame(
        [("f.csv", i + 1, s.encode("latin-1")) for i, s in enumerate(lines)], "file_name string, line_no bigint, line binary"
    )
    decoded = csv_extract.decoded_lines(raw)
    assert [r.n_fields for r in decoded.orderBy("line_no").collect()] == [3, 2, 4, 3, 2]
    assert [r.line_no for r in csv_extract.rejected_lines(raw, 3).collect()] == [4]


def test_stored_reject_counts(spark, odd, tmp_path):
    raw = tables.order_csv_lines(spark, odd)
    ij.ingest_csv(spark, raw, str(tmp_path / "ingest"))
    stored = {r.file_name: r.n_rejected for r in spark.read.parquet(str(tmp_path / "ingest" / "reject_counts")).collect()}
    assert stored == {r.file_name: r.n_rejected for r in csv_extract.reject_counts(raw).collect()}
    assert sum(stored.values()) == ij.order_csv_rejects(spark, odd).count()
