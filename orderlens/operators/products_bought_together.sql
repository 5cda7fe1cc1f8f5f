with items as (select distinct order_number, product_code from order_lines where product_code is not null),
sold as (select product_code, count(*) as n from items group by product_code),
baskets as (select count(distinct order_number) as n from items)
select a.product_code as product_a, b.product_code as product_b, count(*) as n_orders,
       count(*)::double / any_value(baskets.n) as support,
       count(*)::double / any_value(sa.n) as confidence_ab,
       count(*)::double / any_value(sb.n) as confidence_ba,
       (count(*)::double / any_value(sa.n)) / (any_value(sb.n)::double / any_value(baskets.n)) as lift
from items a join items b on a.order_number = b.order_number and a.product_code < b.product_code
join sold sa on sa.product_code = a.product_code
join sold sb on sb.product_code = b.product_code
cross join baskets
group by a.product_code, b.product_code
