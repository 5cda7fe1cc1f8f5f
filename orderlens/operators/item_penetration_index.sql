-- Product's share of the territory's sales over its share of all sales.
with c as (select * from order_lines where product_code is not null and sales is not null),
p as (select territory, product_code, sum(sales)::double as s from c group by all),
t as (
    select territory, product_code,
        s / nullif(sum(s) over (partition by territory), 0) as territory_share,
        sum(s) over (partition by product_code) / nullif((select sum(sales) from c)::double, 0) as overall_share
    from p
)
select *, territory_share / nullif(overall_share, 0) as penetration_index from t
