-- Lines per customer and product, both present.
select customer_name, product_code, count(*) as n_lines
from order_lines
where customer_name is not null and product_code is not null
group by all
