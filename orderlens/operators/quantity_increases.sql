-- Lines whose quantity exceeds that of the customer's previous line of the same product.
select order_number, order_line_number, customer_name, product_code, order_date, qty, prev_qty
from (
    select *, quantity_ordered as qty,
        lag(quantity_ordered) over (
            partition by customer_name, product_code
            order by order_date nulls last, order_number nulls last, order_line_number nulls last,
                     quantity_ordered nulls last, sales nulls last) as prev_qty
    from order_lines
)
where qty > prev_qty
