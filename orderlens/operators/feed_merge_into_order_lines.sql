-- First feed deliveries with an order date whose line is not among the stored order lines.
select order_number, order_line_number, order_date, quantity_ordered, price_each, sales, status,
    quarter(order_date)::integer as qtr_id, month(order_date)::integer as month_id,
    year(order_date)::integer as year_id, product_line, product_code, customer_name, country, territory
from (
    select * from order_line_feed
    qualify row_number() over (partition by order_number, order_line_number order by arrived_at, delivery_id) = 1
) f
where order_date is not null
  and not exists (select 1 from order_lines l
                  where l.order_number = f.order_number and l.order_line_number = f.order_line_number)
