-- Mean, median and count of (customer, territory) sales totals per territory.
with t as (
    select customer_name, territory, coalesce(sum(sales), 0)::double as total
    from order_lines group by all
)
select territory, avg(total) as mean, median(total) as median, count(*) as count
from t group by territory
