-- Order lines stored in two or more differing versions.
select order_number, order_line_number, count(*) as n_versions, sum(n) as n_rows,
    min(quantity_ordered) as min_quantity, max(quantity_ordered) as max_quantity
from (select order_number, quantity_ordered, price_each, order_line_number, sales, order_date, status, qtr_id, month_id, year_id, product_line, msrp, product_code, customer_name, phone, address_line1, address_line2, city, state, postal_code, country, territory, contact_last_name, contact_first_name, deal_size, count(*) as n from order_lines group by all)
group by order_number, order_line_number
having count(*) >= 2
