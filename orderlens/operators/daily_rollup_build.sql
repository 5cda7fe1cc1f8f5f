-- Dense daily product rollup over order_lines: calendar days from the first to the
-- last order day x every product (null included), day total, running total and the
-- trailing 45-day total (the day and the 44 days before it).
with bounds as (
    select min(cast(order_date as date)) as lo, max(cast(order_date as date)) as hi from order_lines
),
days as (
    select distinct c.date_actual from calendar_days c, bounds b where c.date_actual between b.lo and b.hi
),
products as (select distinct product_code from order_lines),
sums as (
    select product_code, cast(order_date as date) as d, sum(sales) as s
    from order_lines where product_code is not null group by all
),
dense as (
    select d.date_actual, p.product_code, cast(coalesce(s.s, 0) as decimal(28,2)) as total_sales
    from days d cross join products p
    left join sums s on s.d = d.date_actual and s.product_code = p.product_code
)
select date_actual, product_code, total_sales,
    cast(sum(total_sales) over (partition by product_code order by date_actual
        rows between unbounded preceding and current row) as decimal(28,2)) as sales_to_date,
    cast(sum(total_sales) over (partition by product_code order by date_actual
        range between interval 44 days preceding and current row) as decimal(28,2)) as sales_45d
from dense
