-- Sales from 1 January through 30 June, and whole-year sales, per calendar year.
select year(order_date)::integer as year_id,
    cast(coalesce(sum(case when month(order_date) < 6 or (month(order_date) = 6 and day(order_date) <= 30)
                          then sales end), 0) as decimal(28,2)) as ytd_sales,
    cast(coalesce(sum(sales), 0) as decimal(28,2)) as full_year_sales
from order_lines group by all
