-- Per product line: least-squares fit of monthly sales (from the overall first month
-- through June 2024) on month-of-year effects and a trend; 2024 full-year forecast.
with scoped as (select * from order_lines where order_date < timestamp '2024-07-01'),
f as (select min(date_trunc('month', order_date))::date as first from scoped),
months as (
    select unnest(generate_series(f.first, date '2024-06-01', interval 1 month))::date as month from f
),
keys as (select distinct product_line from order_lines where product_line is not null),
monthly as (
    select product_line, date_trunc('month', order_date)::date as month, sum(sales)::double as y
    from scoped group by all
),
s as (
    select k.product_line, m.month, coalesce(y.y, 0) as y,
        (year(m.month) - year(f.first)) * 12 + month(m.month) - month(f.first) as t, month(m.month) as mo
    from keys k cross join months m cross join f
    left join monthly y on y.product_line = k.product_line and y.month = m.month
),
pm as (select product_line, mo, avg(t) as tbar, avg(y) as ybar from s group by all),
fit as (
    select product_line,
        sum((s.t - pm.tbar) * (s.y - pm.ybar)) / nullif(sum(pow(s.t - pm.tbar, 2)), 0) as slope,
        sum(case when year(s.month) = 2024 then s.y else 0 end) as ytd, count(*) as n
    from s join pm using (product_line, mo) group by product_line
),
rest as (
    select pm.product_line,
        sum(pm.ybar + fit.slope * ((2024 - year(f.first)) * 12 - month(f.first) + pm.mo - pm.tbar)) as pr
    from pm join fit using (product_line), f where pm.mo > 6 group by pm.product_line
)
select product_line,
    case when n >= 13 and slope is not null then ytd end as actual_ytd,
    case when n >= 13 and slope is not null then pr end as predicted_rest,
    case when n >= 13 and slope is not null then ytd + pr end as full_year_forecast,
    case when n >= 13 then slope end as slope
from fit left join rest using (product_line)
