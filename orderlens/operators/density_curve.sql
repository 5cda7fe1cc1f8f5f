-- Gaussian kernel density on 200 points from min to max, Scott's bandwidth, scaled to 30-bin counts.
with v as (
    select 'quantity_ordered' as column_name, cast(quantity_ordered as double) as x from order_lines where quantity_ordered is not null
    union all
    select 'price_each' as column_name, cast(price_each as double) as x from order_lines where price_each is not null
    union all
    select 'sales' as column_name, cast(sales as double) as x from order_lines where sales is not null
    union all
    select 'msrp' as column_name, cast(msrp as double) as x from order_lines where msrp is not null
),
s as (
    select column_name, count(*) as n, min(x) as lo, max(x) as hi, stddev_samp(x) as sd
    from v group by all having count(*) >= 2 and stddev_samp(x) > 0
),
p as (
    select column_name, n, lo, hi, sd * pow(n, -0.2) as h, g.point,
        lo + g.point * (hi - lo) / 199 as gx
    from s cross join range(0, 200) g(point)
),
d as (select column_name, x, count(*) as cnt from v group by all)
select p.column_name, p.point::integer as point, p.gx as x,
    sum(d.cnt * exp(-0.5 * pow((p.gx - d.x) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) as density,
    sum(d.cnt * exp(-0.5 * pow((p.gx - d.x) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) * p.n * (p.hi - p.lo) / 30
        as scaled_count
from p join d using (column_name)
group by p.column_name, p.point, p.gx, p.n, p.h, p.hi, p.lo
