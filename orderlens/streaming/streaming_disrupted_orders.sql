-- Disrupted feed lines per status, each line counted once from its first delivery.
with feed_first as (
    select * from order_line_feed
    qualify row_number() over (partition by order_number, order_line_number order by arrived_at, delivery_id) = 1
)
select status, count(distinct order_number) as n_orders, count(*) as n_lines,
    cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales
from feed_first where status in ('Cancelled', 'On Hold', 'Disputed') group by all
