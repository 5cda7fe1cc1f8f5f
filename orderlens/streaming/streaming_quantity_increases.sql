-- Dated first feed deliveries whose quantity exceeds the customer's previous line of the product.
with feed_first as (
    select * from order_line_feed
    qualify row_number() over (partition by order_number, order_line_number order by arrived_at, delivery_id) = 1
)
select order_number, order_line_number, customer_name, product_code, order_date, qty, prev_qty from (
    select *, quantity_ordered as qty,
        lag(quantity_ordered) over (partition by customer_name, product_code
            order by order_date nulls last, order_number nulls last, order_line_number nulls last) as prev_qty
    from feed_first where order_date is not null
) where qty > prev_qty
