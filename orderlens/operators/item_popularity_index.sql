-- Product quantity over the quantity of all products.
with c as (select * from order_lines where product_code is not null and quantity_ordered is not null)
select product_code, sum(quantity_ordered)::bigint as total_quantity,
    sum(quantity_ordered)::double / (select sum(quantity_ordered) from c)::double as popularity_index
from c group by all
