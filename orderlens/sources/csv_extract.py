"""CSV extract files held as raw lines: decode, split, type and quarantine.

The table holds one row per physical line (file_name, line_no, line bytes). Lines
are decoded as ISO-8859-1 and parsed by Spark's own CSV parser (``from_csv``) in
parallel; nothing is read on the driver. Line 1 of each file is the header, whose
25 names follow the order-line column order. A line with more fields than the
header is rejected to a quarantine; a shorter one is padded with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import ORDER_LINE_COLUMNS

# Header names of the extract files, in field order.
CSV_HEADER = [
    "ORDERNUMBER", "QUANTITYORDERED", "PRICEEACH", "ORDERLINENUMBER", "SALES", "ORDERDATE",
    "STATUS", "QTR_ID", "MONTH_ID", "YEAR_ID", "PRODUCTLINE", "MSRP", "PRODUCTCODE",
    "CUSTOMERNAME", "PHONE", "ADDRESSLINE1", "ADDRESSLINE2", "CITY", "STATE", "POSTALCODE",
    "COUNTRY", "TERRITORY", "CONTACTLASTNAME", "CONTACTFIRSTNAME", "DEALSIZE",
]

# Field texts read as missing values, as pandas reads them by default.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Order-line column types; the remaining columns are text.
TYPED_COLUMNS = {
    "order_number": "bigint", "quantity_ordered": "int", "price_each": "decimal(18,2)",
    "order_line_number": "int", "sales": "decimal(18,2)", "qtr_id": "int", "month_id": "int",
    "year_id": "int", "msrp": "int",
}

# A quoted stretch. A field with doubled quotes inside is several stretches in a row.
_QUOTED = r'"[^"]*"'
_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def decoded_lines(raw: DataFrame) -> DataFrame:
    """(file_name, line_no, text, n_fields) for every line that is neither a header nor blank."""
    text = F.regexp_replace(F.decode(F.col("line"), "ISO-8859-1"), r"\r\z", "")
    unquoted = F.regexp_replace(F.col("text"), _QUOTED, "")
    n_fields = (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")
    return (
        raw.select("file_name", "line_no", text.alias("text"))
        .where((F.col("line_no") != 1) & (F.length("text") > 0))
        .withColumn("n_fields", n_fields)
    )


def rejected_lines(raw: DataFrame, n_columns: int = len(CSV_HEADER)) -> DataFrame:
    """Lines with more fields than the header: file_name, line_no, n_fields, line."""
    return decoded_lines(raw).where(F.col("n_fields") > n_columns).select(
        "file_name", "line_no", "n_fields", F.col("text").alias("line")
    )


def parse_order_date(c: F.Column) -> F.Column:
    """M/d/yyyy H:mm text to timestamp_ntz; null when it does not parse."""
    parts = [F.regexp_extract(c, _DATE, i).cast("int") for i in range(1, 6)]
    ok = c.rlike(_DATE)
    return F.when(
        ok, F.try_make_timestamp_ntz(parts[2], parts[0], parts[1], parts[3], parts[4], F.lit(0))
    )


def _ddl(n_columns: int) -> str:
    return ", ".join(f"f{i} string" for i in range(n_columns))


def typed_lines(raw: DataFrame, n_columns: int = len(CSV_HEADER)) -> DataFrame:
    """Accepted lines as typed order lines with file_name and line_no, repeated lines kept."""
    kept = decoded_lines(raw).where(F.col("n_fields") <= n_columns)
    parsed = kept.select(
        "file_name", "line_no",
        F.from_csv(F.col("text"), _ddl(n_columns),
                   {"escape": '"', "mode": "PERMISSIVE"}).alias("r"),
    )
    cols = []
    for i, name in enumerate(ORDER_LINE_COLUMNS):
        raw_field = F.col(f"r.f{i}")
        field = F.when(~raw_field.isin(*NULL_TOKENS), raw_field)
        if name == "order_date":
            value = parse_order_date(field)
        elif name in TYPED_COLUMNS:
            value = field.try_cast(TYPED_COLUMNS[name])
        else:
            value = field
        cols.append(value.alias(name))
    return parsed.select("file_name", "line_no", *cols)


def reject_counts(raw: DataFrame, n_columns: int = len(CSV_HEADER)) -> DataFrame:
    """Rejected lines per extract file."""
    return count_rejects(rejected_lines(raw, n_columns), raw)


def count_rejects(rejected: DataFrame, raw: DataFrame) -> DataFrame:
    """Rejected lines per extract file of ``raw``, 0 for files without any.

    ``rejected`` holds rows as ``rejected_lines`` returns them.
    """
    each = rejected.select("file_name", F.lit(1).alias("n")).unionByName(
        raw.select("file_name", F.lit(0).alias("n")).distinct())
    return each.groupBy("file_name").agg(F.sum("n").alias("n_rejected"))
