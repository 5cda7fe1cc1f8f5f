-- Ten customers with the highest total sales (ties by name), ranked.
select cast(row_number() over (order by total_sales desc, customer_name) as integer) as rank,
       customer_name, total_sales
from (
    select customer_name, cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales
    from order_lines where customer_name is not null group by all
)
qualify rank <= 10
