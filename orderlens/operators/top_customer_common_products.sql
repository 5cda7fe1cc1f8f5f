-- Products bought by each of the two customers with the highest total sales.
with top2 as (
    select customer_name from (
        select customer_name, coalesce(sum(sales), 0) as total
        from order_lines where customer_name is not null group by all
    ) order by total desc, customer_name limit 2
)
select product_code from order_lines
where product_code is not null and customer_name in (select customer_name from top2)
group by product_code
having count(distinct customer_name) = 2 and (select count(*) from top2) = 2
