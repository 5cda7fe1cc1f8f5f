-- Dense daily rollup keyed by product line (null line is its own series).
with bounds as (
    select min(cast(order_date as date)) as lo, max(cast(order_date as date)) as hi from order_lines
),
days as (
    select distinct c.date_actual from calendar_days c, bounds b where c.date_actual between b.lo and b.hi
),
lines_ as (select distinct product_line from order_lines),
sums as (
    select product_line, cast(order_date as date) as d, sum(sales) as s
    from order_lines group by all
),
dense as (
    select d.date_actual, p.product_line, cast(coalesce(s.s, 0) as decimal(28,2)) as total_sales
    from days d cross join lines_ p
    left join sums s on s.d = d.date_actual and s.product_line is not distinct from p.product_line
)
select date_actual, product_line, total_sales,
    cast(sum(total_sales) over (partition by product_line order by date_actual
        rows between unbounded preceding and current row) as decimal(28,2)) as sales_to_date,
    cast(sum(total_sales) over (partition by product_line order by date_actual
        range between interval 44 days preceding and current row) as decimal(28,2)) as sales_45d
from dense
