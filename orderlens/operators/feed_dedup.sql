-- The first delivery (smallest arrived_at, then delivery_id) of each order line.
select * from order_line_feed
qualify row_number() over (partition by order_number, order_line_number order by arrived_at, delivery_id) = 1
