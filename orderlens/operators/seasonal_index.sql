-- Mean over years of (month's sales / the year's average month) per month of year.
with m as (
    select year(order_date) as y, month(order_date) as mo, coalesce(sum(sales), 0)::double as s
    from order_lines group by all
),
g as (
    select y.y, mo.mo, coalesce(m.s, 0) as s
    from (select distinct y from m) y cross join range(1, 13) mo(mo)
    left join m on m.y = y.y and m.mo = mo.mo
),
r as (select y, mo, s, sum(s) over (partition by y) / 12 as mean from g)
select mo::integer as month_id, avg(s / mean) as seasonal_index, count(*) as n_years
from r where mean <> 0 group by mo
