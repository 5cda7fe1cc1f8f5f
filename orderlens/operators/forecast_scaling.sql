-- 2024 sales to 30 June scaled by earlier years' full-year over same-cut year-to-date sales.
with y as (
    select year(order_date) as y,
        sum(case when month(order_date) < 6 or (month(order_date) = 6 and day(order_date) <= 30) then sales end)::double as ytd,
        sum(sales)::double as full_sales
    from order_lines group by all
),
a as (
    select coalesce(sum(ytd) filter (where y = 2024), 0) as ytd_sales,
        sum(coalesce(full_sales, 0)) filter (where y < 2024) / nullif(sum(coalesce(ytd, 0)) filter (where y < 2024), 0) as scaling_factor
    from y
)
select 2024 as year_id, ytd_sales, scaling_factor, ytd_sales * scaling_factor as full_year_forecast from a
