"""The order reports as SQL text, run by Spark SQL over the order lines registered as a view.

Teams that keep their reports as SQL can register the tables under their names and
run these statements unchanged. They follow the DataFrame versions: the days of a hot
customer are windows of their own, and the rollup's grid is made from the product list
instead of a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources import tables

# Spark SQL text of the reports, keyed by report name.
FIRST_PRODUCT_PER_MONTH = """
select product_code, month_id, year_id from (
    select product_code, month_id, year_id,
        row_number() over (partition by year_id, month_id
            order by order_date asc nulls last, order_number asc nulls last, order_line_number asc nulls last,
                     product_code asc nulls last, quantity_ordered asc nulls last, sales asc nulls last) as rank_in_month
    from order_lines)
where rank_in_month = 1
order by year_id, month_id
"""

TOP_CUSTOMER_COMMON_PRODUCTS = """
with top_customers as (
    select customer_name from order_lines where customer_name is not null
    group by customer_name order by coalesce(sum(sales), 0) desc, customer_name limit 2
)
select product_code from order_lines
where product_code is not null and customer_name in (select customer_name from top_customers)
group by product_code
having count(distinct customer_name) = 2
"""

# Each customer's lines of a product are compared within a day; the last quantity of each day is carried to the next.
QUANTITY_INCREASES = """
with lines as (
    select order_number, order_line_number, customer_name, product_code, order_date, quantity_ordered as qty, sales,
        coalesce(to_date(order_date), date'9999-12-31') as day
    from order_lines
), compared as (
    select *, lag(qty) over in_day as qty_before, row_number() over in_day = 1 as opens_day
    from lines
    window in_day as (partition by customer_name, product_code, day
        order by order_date asc nulls last, order_number asc nulls last, order_line_number asc nulls last,
                 qty asc nulls last, sales asc nulls last)
), last_of_day as (
    select customer_name, product_code, day,
        max_by(qty, struct(order_date is null, order_date, order_number is null, order_number,
            order_line_number is null, order_line_number, qty is null, qty, sales is null, sales)) as last_qty
    from lines group by customer_name, product_code, day
), carried as (
    select customer_name, product_code, day,
        lag(last_qty) over (partition by customer_name, product_code order by day) as qty_before
    from last_of_day
)
select order_number, order_line_number, customer_name, product_code, order_date, qty, prev_qty from (
    select l.*, if(l.opens_day, c.qty_before, l.qty_before) as prev_qty
    from compared l left join carried c
        on l.customer_name <=> c.customer_name and l.product_code <=> c.product_code and l.day = c.day)
where qty > prev_qty
"""

DAILY_SALES_BY_PRODUCT = """
select to_date(order_date) as date_actual, product_code, sum(sales) as total_sales
from order_lines
where to_date(order_date) in (select date_actual from calendar_days) and product_code is not null
group by to_date(order_date), product_code
"""

# Sales, running total and trailing 45-day total of every product on every calendar day from the first order to the last.
DAILY_ROLLUP = """
with sums as (
    select product_code, to_date(order_date) as date_actual, sum(sales) as total_sales
    from order_lines where product_code is not null
    group by product_code, to_date(order_date)
), products as (
    select product_code,
        (select min(to_date(order_date)) from order_lines) as first_day,
        (select max(to_date(order_date)) from order_lines) as last_day
    from order_lines group by product_code
), grid as (
    select product_code, date_actual
    from products lateral view explode(sequence(first_day, last_day)) days as date_actual
    where date_actual in (select date_actual from calendar_days)
), dense as (
    select date_actual, product_code, cast(coalesce(total_sales, 0) as decimal(28, 2)) as total_sales
    from grid left join sums using (product_code, date_actual)
)
select date_actual, product_code, total_sales,
    cast(sum(total_sales) over (partition by product_code order by unix_date(date_actual)
        rows between unbounded preceding and current row) as decimal(28, 2)) as sales_to_date,
    cast(sum(total_sales) over (partition by product_code order by unix_date(date_actual)
        range between 44 preceding and current row) as decimal(28, 2)) as sales_45d
from dense
"""

REPORTS = {
    "first_product_per_month": FIRST_PRODUCT_PER_MONTH,
    "top_customer_common_products": TOP_CUSTOMER_COMMON_PRODUCTS,
    "quantity_increases": QUANTITY_INCREASES,
    "daily_sales_by_product": DAILY_SALES_BY_PRODUCT,
    "daily_rollup": DAILY_ROLLUP,
}


def register_views(spark: SparkSession, base_dir: str) -> None:
    """Registers order_lines and calendar_days as temporary views of the folder's tables."""
    tables.order_lines(spark, base_dir).createOrReplaceTempView("order_lines")
    tables.calendar_days(spark, base_dir).createOrReplaceTempView("calendar_days")


def run_report(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    register_views(spark, base_dir)
    return spark.sql(REPORTS[name])


def report_sql_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs every report as SQL text over the views; one row per report row, as JSON with the report's columns."""
    register_views(spark, base_dir)
    parts = [f"select '{name}' as report, to_json(struct(*), map('ignoreNullFields', 'false')) as row from ({sql})"
             for name, sql in REPORTS.items()]
    return spark.sql("\nunion all\n".join(parts))
