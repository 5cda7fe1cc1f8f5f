-- Lines, orders and sales per stored year and status.
select year_id, status, count(*) as n_lines, count(distinct order_number) as n_orders,
    cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales
from order_lines group by all
