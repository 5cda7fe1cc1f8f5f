import pytest
from pyspark.sql import functions as F

from orderlens.operators import profiling, quality, reference_sql
from orderlens.operators.quality import name_key_of
from orderlens.plans import profile_jobs as pj
from orderlens.sources import tables
from tests.oracle import assert_matches

PROFILES = [
    ("column_quality_summary", pj.column_quality_summary),
    ("value_counts", pj.value_counts),
    ("numeric_histogram", pj.numeric_histogram),
    ("density_curve", pj.density_curve),
    ("duplicate_line_report", pj.duplicate_line_report),
    ("order_line_conflicts", pj.order_line_conflicts),
    ("customer_name_variants", pj.customer_name_variants),
]


@pytest.mark.parametrize("name,job", PROFILES, ids=[n for n, _ in PROFILES])
def test_profile_matches_sql_on_odd_tables(spark, odd, name, job):
    assert_matches(job(spark, odd), reference_sql(name), odd)


def test_mode_ties_take_smallest_value_in_own_type(spark):
    df = spark.createDataFrame([(10,), (9,), (10,), (9,), (None,)], "x int")
    row = profiling.column_quality_summary(df).first()
    assert (row.num_nulls, row.num_unique_values, row.modal_value, row.modal_n) == (1, 2, "9", 2)


def test_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,), (None,)], "x string")
    row = profiling.column_quality_summary(df).first()
    assert (row.num_nulls, row.num_unique_values, row.modal_value, row.modal_n) == (3, 0, None, 0)


def test_histogram_bin_edges(spark):
    df = spark.createDataFrame([(i,) for i in range(31)], "quantity_ordered int")
    rows = {r.bin: r.n for r in profiling.histogram(df, ["quantity_ordered"]).collect()}
    assert rows[30] == 2 and all(rows[b] == 1 for b in range(1, 30))


def test_constant_column_has_one_bin_and_no_curve(spark):
    df = spark.createDataFrame([(5,), (5,), (5,)], "quantity_ordered int")
    hist = profiling.histogram(df, ["quantity_ordered"]).where("n > 0").collect()
    assert len(hist) == 1 and hist[0].n == 3
    assert profiling.density_curve(df, ["quantity_ordered"]).count() == 0


def test_distributions_threshold_switches_to_histogram(spark):
    base = [(i,) for i in range(19)]
    few = spark.createDataFrame(base, "x int")
    assert {r.kind for r in profiling.column_distributions(few, skip=[]).collect()} == {"counts"}
    more = spark.createDataFrame(base + [(None,)], "x int")
    assert {r.kind for r in profiling.column_distributions(more, skip=[]).collect()} == {"histogram"}


def test_distributions_cover_unskipped_columns(spark, odd):
    lines = tables.order_lines(spark, odd)
    out = profiling.column_distributions(lines)
    cols = {r.column_name for r in out.select("column_name").distinct().collect()}
    assert "customer_name" not in cols and "postal_code" in cols and "sales" in cols
    hist = out.where(F.col("kind") == "histogram")
    expected = profiling.histogram(lines, [c for c in ["quantity_ordered", "price_each", "sales", "msrp"]])
    assert sorted(hist.select("column_name", "bin", "n").collect()) == sorted(
        expected.select("column_name", "bin", "n").collect()
    )


def test_name_key():
    # Invented names for the test: decomposed accent, odd spacing, upper case.
    assert name_key_of("  Café   Royal  ") == name_key_of("CAFÉ ROYAL") == "café royal"


def test_modal_ties_are_ordered_in_the_columns_own_type(spark):
    rows = [(2**53 + 1, "10", "2024-01-01 00:00:00.5"), (2**53, "9", "2024-01-01 00:00:00.25"), (2**53 + 2, "é", None)]
    df = spark.createDataFrame(rows, "n long, t string, at string").withColumns({"d": F.col("t").try_cast("decimal(18,2)"), "at": F.to_timestamp("at")})
    got = {r.column_name: (r.modal_value, r.modal_n, r.num_unique_values) for r in profiling.column_quality_summary(df).collect()}
    assert got == {"n": (str(2**53), 1, 3), "t": ("10", 1, 3), "d": ("9.00", 1, 2), "at": ("2024-01-01 00:00:00", 1, 2)}


@pytest.mark.parametrize("report", [pj.duplicate_line_report, pj.order_line_conflicts])
def test_copies_and_versions_are_found_without_moving_whole_rows(spark, odd, capsys, report):
    report(spark, odd).explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert moved and not any("postal_code" in line and "sha2" not in line for line in moved)


def test_rows_that_differ_only_in_where_a_value_stands_are_no_copies(spark, odd):
    schema = tables.order_lines(spark, odd).schema
    texts = [("1:a", None), (None, "1:a"), ("", None), (None, ""), ("a", "1:"), ("a1:", ""), ("a", "1:")]
    rows = [{"order_number": 1, "order_line_number": 1, "quantity_ordered": 2, "address_line2": a, "city": b} for a, b in texts]
    lines = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    assert [r.n_copies for r in quality.duplicate_line_report(lines).collect()] == [2]
    assert [(r.n_versions, r.n_rows) for r in quality.order_line_conflicts(lines).collect()] == [(6, 7)]
