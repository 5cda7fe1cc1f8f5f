-- Seasonal index per product line: for each line, the mean over the years in which
-- it has rows of (month's sales / that year's average month), per month of year.
with m as (
    select product_line, year(order_date) as y, month(order_date) as mo,
           coalesce(sum(sales), 0)::double as s
    from order_lines group by all
),
g as (
    select y.product_line, y.y, mo.mo, coalesce(m.s, 0) as s
    from (select distinct product_line, y from m) y cross join range(1, 13) mo(mo)
    left join m on m.product_line is not distinct from y.product_line and m.y = y.y and m.mo = mo.mo
),
r as (select product_line, y, mo, s, sum(s) over (partition by product_line, y) / 12 as mean from g)
select product_line, mo::integer as month_id, avg(s / mean) as seasonal_index, count(*) as n_years
from r where mean <> 0 group by product_line, mo
