-- Least-squares fit of monthly sales on month-of-year effects and a trend, through June 2024;
-- the 2024 forecast is the actual January-June plus the fitted July-December.
with scoped as (select * from order_lines where order_date < timestamp '2024-07-01'),
f as (select min(date_trunc('month', order_date))::date as first from scoped),
months as (
    select unnest(generate_series(f.first, date '2024-06-01', interval 1 month))::date as month from f
),
monthly as (select date_trunc('month', order_date)::date as month, sum(sales)::double as y from scoped group by all),
s as (
    select m.month, coalesce(y.y, 0) as y,
        (year(m.month) - year(f.first)) * 12 + month(m.month) - month(f.first) as t, month(m.month) as mo
    from months m cross join f left join monthly y using (month)
),
pm as (select mo, avg(t) as tbar, avg(y) as ybar from s group by mo),
fit as (
    select sum((s.t - pm.tbar) * (s.y - pm.ybar)) / nullif(sum(pow(s.t - pm.tbar, 2)), 0) as slope,
        sum(case when year(s.month) = 2024 then s.y else 0 end) as ytd, count(*) as n
    from s join pm using (mo)
),
rest as (
    select sum(pm.ybar + fit.slope * ((2024 - year(f.first)) * 12 - month(f.first) + pm.mo - pm.tbar)) as pr
    from pm, fit, f where pm.mo > 6
)
select 2024 as year_id,
    case when n >= 13 and slope is not null then ytd end as actual_ytd,
    case when n >= 13 and slope is not null then pr end as predicted_rest,
    case when n >= 13 and slope is not null then ytd + pr end as full_year_forecast,
    case when n >= 13 then slope end as slope
from fit, rest
