-- Mean, median and count of customer CVI over distinct (customer, country) pairs; null country as 'Missing'.
with t as (
    select customer_name, coalesce(sum(sales), 0)::double as total
    from order_lines where customer_name is not null group by all
),
c as (select customer_name, total / nullif(avg(total) over (), 0) as cvi from t),
p as (select distinct customer_name, country from order_lines where customer_name is not null)
select coalesce(p.country, 'Missing') as country, avg(c.cvi) as mean, median(c.cvi) as median, count(*) as count
from p join c using (customer_name)
group by p.country
