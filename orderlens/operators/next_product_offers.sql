with items as (
    select distinct lower(trim(regexp_replace(nfc_normalize(customer_name), '\s+', ' ', 'g'))) as name_key, product_code
    from order_lines where customer_name is not null and product_code is not null
),
buyers as (select product_code, count(*) as n_buyers from items group by product_code),
common as (
    select a.name_key, b.name_key as other, count(*) as n
    from items a join items b on a.product_code = b.product_code and a.name_key <> b.name_key
    group by a.name_key, b.name_key
),
scored as (
    select c.name_key, i.product_code, sum(c.n)::bigint as score
    from common c join items i on i.name_key = c.other
    where not exists (select 1 from items o where o.name_key = c.name_key and o.product_code = i.product_code)
    group by c.name_key, i.product_code
)
select name_key, row_number() over (partition by name_key order by score desc, product_code) as offer_rank,
       product_code, score, n_buyers
from scored join buyers using (product_code)
qualify offer_rank <= 5
