-- Product's share of the country's sales over its share of all sales.
with c as (select * from order_lines where product_code is not null and sales is not null),
p as (select country, product_code, sum(sales)::double as s from c group by all),
t as (
    select country, product_code,
        s / nullif(sum(s) over (partition by country), 0) as country_share,
        sum(s) over (partition by product_code) / nullif((select sum(sales) from c)::double, 0) as overall_share
    from p
)
select *, country_share / nullif(overall_share, 0) as penetration_index from t
