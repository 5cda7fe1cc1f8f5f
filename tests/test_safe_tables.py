"""Stored tables and files keep every row, column and character; small cases worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import profiling
from orderlens.operators.forecast import forecast_regression
from orderlens.plans import ingest_jobs
from orderlens.session import new_work_dir
from orderlens.sources import csv_extract, store, tables
from orderlens.sources.files import write_csv


def test_merged_table_keeps_all_columns_and_rows(spark, sf001):
    path = new_work_dir(spark, "merge_columns")
    lines = tables.order_lines(spark, sf001)
    added = ingest_jobs.merge_feed(spark, lines, path, tables.order_line_feed(spark, sf001)).count()
    for file in {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}:
        assert spark.read.parquet(file).columns == lines.columns
    merged = ingest_jobs.merged_order_lines(spark, lines, path)
    assert merged.columns == lines.columns and merged.count() == lines.count() + added


def test_csv_sink_keeps_spaces(spark, tmp_path):
    names = [" Atelier", "Atelier ", "Atelier", 'a "b", c']
    write_csv(spark.createDataFrame([(n,) for n in names], "customer_name string"), str(tmp_path / "csv"))
    back = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "csv"))
    assert sorted(r[0] for r in back.collect()) == sorted(names)


def test_extract_lines_with_long_quoted_field_and_carriage_returns(spark):
    raw = spark.createDataFrame(
        [("a", 1, b"head"), ("a", 2, b'1,"' + b"x" * 100_000 + b',""y"""'), ("a", 3, b"1,2\r\r"), ("b", 1, b"head")],
        "file_name string, line_no long, line binary")
    got = {r.line_no: (r.n_fields, r.text[-2:]) for r in csv_extract.decoded_lines(raw).collect()}
    assert got == {2: (2, '""'), 3: (2, "2\r")}
    assert {r.file_name: r.n_rejected for r in csv_extract.reject_counts(raw, 1).collect()} == {"a": 2, "b": 0}


def test_histogram_value_on_an_edge_starts_its_bin(spark):
    df = spark.createDataFrame([(Decimal("0.10") * i,) for i in range(31)], "price_each decimal(18,2)")
    assert [r.n for r in profiling.histogram(df, ["price_each"]).orderBy("bin").collect()] == [1] * 29 + [2]


def test_forecast_series_start_at_the_first_month_of_any_line(spark):
    rows = [(dt.datetime(2022, 1, 5), None, 1.0), (dt.datetime(2023, 3, 5), "A", 12.0), (dt.datetime(2024, 9, 1), "B", 5.0)]
    lines = spark.createDataFrame(rows, "order_date timestamp_ntz, product_line string, sales double")
    got = {r.product_line: r for r in forecast_regression(lines, dt.date(2024, 6, 30), ["product_line"]).collect()}
    assert set(got) == {"A", "B"} and got["B"].full_year_forecast == 0
    # Thirty months from January 2022: March is seen at t = 2, 14 and 26 with 0, 12 and 0.
    assert abs(got["A"].slope) < 1e-9 and got["A"].actual_ytd == 0


def _sales(days, products):
    """Invented sales: one line per day and product."""
    return [(dt.datetime.combine(d, dt.time()), p, Decimal(i + 1)) for i, d in enumerate(days) for p in products]


LINES = "order_date timestamp_ntz, product_code string, sales decimal(18,2)"
