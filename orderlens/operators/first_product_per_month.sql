-- Product on the first line of each stored year and month (line order with nulls last).
select product_code, month_id, year_id
from order_lines
qualify row_number() over (
    partition by year_id, month_id
    order by order_date nulls last, order_number nulls last, order_line_number nulls last,
             product_code nulls last, quantity_ordered nulls last, sales nulls last) = 1
order by year_id, month_id
