-- Sales of each product line per country and its share of the country's sales.
select country, product_line, cast(coalesce(s, 0) as decimal(28,2)) as total_sales,
    coalesce(s, 0)::double / nullif(sum(s) over (partition by country)::double, 0) as share_of_country
from (select country, product_line, sum(sales) as s from order_lines group by all)
