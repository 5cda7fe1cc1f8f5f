-- Monthly sales, quantity, orders and lines per product line.
select date_trunc('month', order_date)::date as month_start, product_line,
    cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales,
    coalesce(sum(quantity_ordered), 0)::bigint as total_quantity,
    count(distinct order_number) as n_orders, count(*) as n_lines
from order_lines group by all
