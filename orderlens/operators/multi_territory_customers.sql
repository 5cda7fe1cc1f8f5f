-- Customers seen with more than one territory (null counts as one) or country.
select * from (
    select customer_name,
        count(distinct territory) + max(case when territory is null then 1 else 0 end) as n_territories,
        count(distinct country) as n_countries
    from order_lines where customer_name is not null group by all
) where n_territories > 1 or n_countries > 1
