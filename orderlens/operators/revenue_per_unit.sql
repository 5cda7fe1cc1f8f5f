-- Product sales over product quantity.
select product_code, cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales,
    sum(quantity_ordered)::bigint as total_quantity,
    coalesce(sum(sales), 0)::double / nullif(sum(quantity_ordered), 0)::double as revenue_per_unit
from order_lines where product_code is not null group by all
