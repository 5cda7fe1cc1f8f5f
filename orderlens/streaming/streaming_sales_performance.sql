-- Monthly sales, orders and lines over the first delivery of each dated feed line.
with feed_first as (
    select * from order_line_feed
    qualify row_number() over (partition by order_number, order_line_number order by arrived_at, delivery_id) = 1
)
select date_trunc('month', order_date)::date as month_start,
    cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales,
    count(distinct order_number) as n_orders, count(*) as n_lines
from feed_first where order_date is not null group by all
