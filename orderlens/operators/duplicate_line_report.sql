-- Groups of identical order-line rows stored more than once.
select order_number, order_line_number, product_code, quantity_ordered, sales, order_date, customer_name, n_copies
from (select order_number, quantity_ordered, price_each, order_line_number, sales, order_date, status, qtr_id, month_id, year_id, product_line, msrp, product_code, customer_name, phone, address_line1, address_line2, city, state, postal_code, country, territory, contact_last_name, contact_first_name, deal_size, count(*) as n_copies from order_lines group by all)
where n_copies > 1
