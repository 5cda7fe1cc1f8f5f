-- Sales, customers and orders per (country, city).
select country, city, cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales,
    count(distinct customer_name) as n_customers, count(distinct order_number) as n_orders
from order_lines group by all
