-- Lifetime value per named customer; active months ignore the year.
select customer_name, min(order_date) as first_order, max(order_date) as last_order,
    count(distinct month_id) as months_active,
    cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales,
    case when count(distinct month_id) = 0 then null
         else cast(coalesce(sum(sales), 0) as double) / count(distinct month_id) end as avg_sales_per_month
from order_lines where customer_name is not null
group by customer_name
order by total_sales desc, customer_name
