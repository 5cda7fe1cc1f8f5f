-- Thirty equal-width bins per numeric measure, from min to max, last bin closed.
with v as (
    select 'quantity_ordered' as column_name, cast(quantity_ordered as double) as x from order_lines where quantity_ordered is not null
    union all
    select 'price_each' as column_name, cast(price_each as double) as x from order_lines where price_each is not null
    union all
    select 'sales' as column_name, cast(sales as double) as x from order_lines where sales is not null
    union all
    select 'msrp' as column_name, cast(msrp as double) as x from order_lines where msrp is not null
),
b0 as (select column_name, min(x) as lo, max(x) as hi from v group by all),
b as (
    select column_name,
        case when lo = hi then lo - 0.5 else lo end as lo,
        case when lo = hi then hi + 0.5 else hi end as hi
    from b0
),
w as (
    select column_name, lo, (hi - lo) / 30 as w, round(lo * 10000)::hugeint as lo_steps, round(hi * 10000)::hugeint as hi_steps
    from b
),
c as (
    select v.column_name, least((round(v.x * 10000)::hugeint - lo_steps) * 30 // (hi_steps - lo_steps) + 1, 30)::integer as bin, count(*) as n
    from v join w using (column_name) group by all
)
select w.column_name, g.bin::integer as bin, w.lo + (g.bin - 1) * w.w as lower, w.lo + g.bin * w.w as upper,
    coalesce(c.n, 0) as n
from w cross join range(1, 31) g(bin)
left join c on c.column_name = w.column_name and c.bin = g.bin
