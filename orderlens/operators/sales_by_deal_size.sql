-- Lines, sales and mean line value per deal size.
select deal_size, count(*) as n_lines, cast(coalesce(sum(sales), 0) as decimal(28,2)) as total_sales,
    avg(sales::double) as avg_sales
from order_lines group by all
