with yearly as (
  select product_code, year(order_date) as y, sum(sales) as s, sum(quantity_ordered)::hugeint as q
  from order_lines where product_code is not null and sales is not null and quantity_ordered is not null and order_date is not null
  group by 1, 2),
spans as (
  select product_code, y from yearly union select product_code, y + 1 from yearly),
compared as (
  select spans.product_code, spans.y, coalesce(a.s, 0) as s1, coalesce(a.q, 0) as q1, coalesce(b.s, 0) as s0, coalesce(b.q, 0) as q0
  from spans
  left join yearly a on a.product_code = spans.product_code and a.y = spans.y
  left join yearly b on b.product_code = spans.product_code and b.y = spans.y - 1
  where spans.y > (select min(y) from yearly) and spans.y <= (select max(y) from yearly)),
cents as (
  select *, (q1 - q0) * (s0 * 100)::hugeint as n from compared),
volumes as (
  select *, case when q1 = 0 or q0 = 0 then s1 - s0
                 else (sign(n) * ((abs(n) * 2 + q0) // (q0 * 2)))::decimal(28,2) / 100 end as v
  from cents)
select product_code, y::int as year_id, s1 - s0 as sales_change, v::decimal(28,2) as volume_effect, (s1 - s0 - v)::decimal(28,2) as price_effect
from volumes
