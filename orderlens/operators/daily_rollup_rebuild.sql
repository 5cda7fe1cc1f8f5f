-- Full rollup over order_lines plus the first delivery of each feed line that has an order date.
with feed_first as (
    select * from order_line_feed
    qualify row_number() over (partition by order_number, order_line_number order by arrived_at, delivery_id) = 1
),
lines as (
    select product_code, order_date, sales from order_lines
    union all
    select product_code, order_date, sales from feed_first where order_date is not null
),
bounds as (select min(cast(order_date as date)) as lo, max(cast(order_date as date)) as hi from lines),
days as (
    select distinct c.date_actual from calendar_days c, bounds b where c.date_actual between b.lo and b.hi
),
products as (select distinct product_code from lines),
sums as (
    select product_code, cast(order_date as date) as d, sum(sales) as s
    from lines where product_code is not null group by all
),
dense as (
    select d.date_actual, p.product_code, cast(coalesce(s.s, 0) as decimal(28,2)) as total_sales
    from days d cross join products p
    left join sums s on s.d = d.date_actual and s.product_code = p.product_code
),
rolled as (
    select date_actual, product_code, total_sales,
        cast(sum(total_sales) over (partition by product_code order by date_actual
            rows between unbounded preceding and current row) as decimal(28,2)) as sales_to_date,
        cast(sum(total_sales) over (partition by product_code order by date_actual
            range between interval 44 days preceding and current row) as decimal(28,2)) as sales_45d
    from dense
)
select * from rolled
