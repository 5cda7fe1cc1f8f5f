-- Customer total over the mean customer total.
with t as (
    select customer_name, cast(coalesce(sum(sales), 0) as decimal(28,2)) as customer_total_sales
    from order_lines where customer_name is not null group by all
)
select customer_name, customer_total_sales,
    case when avg(customer_total_sales::double) over () = 0 then null
         else customer_total_sales::double / avg(customer_total_sales::double) over () end as cvi
from t
