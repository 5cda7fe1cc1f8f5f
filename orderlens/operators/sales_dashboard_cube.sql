select concat_ws(',', case when grouping(year_id) = 0 then 'year_id' end, case when grouping(month_id) = 0 then 'month_id' end,
                 case when grouping(territory) = 0 then 'territory' end, case when grouping(product_line) = 0 then 'product_line' end,
                 case when grouping(status) = 0 then 'status' end) as dims,
       year_id, month_id, territory, product_line, status, count(*) as n_lines, count(distinct order_number) as n_orders,
       count(distinct customer_name) as n_customers, coalesce(sum(quantity_ordered), 0)::bigint as total_quantity,
       coalesce(sum(sales), 0)::decimal(28, 2) as total_sales
from order_lines
group by cube (year_id, month_id, territory, product_line, status)
