-- Sales, customers and orders per country, with the country's share of all sales.
select country, cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales,
    count(distinct customer_name) as n_customers, count(distinct order_number) as n_orders,
    coalesce(sum(sales), 0)::double / nullif((select sum(sales) from order_lines)::double, 0) as share
from order_lines group by all
