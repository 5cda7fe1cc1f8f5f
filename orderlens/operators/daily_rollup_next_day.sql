-- The one day appended after the stored order-line rollup: the next calendar day,
-- counting order lines and first feed deliveries dated on it.
with feed_first as (
    select * from order_line_feed
    qualify row_number() over (partition by order_number, order_line_number order by arrived_at, delivery_id) = 1
),
hist_bounds as (select min(cast(order_date as date)) as lo, max(cast(order_date as date)) as hi from order_lines),
stored_last as (
    select max(c.date_actual) as m from calendar_days c, hist_bounds b where c.date_actual between b.lo and b.hi
),
feed_lines as (select product_code, order_date, sales from feed_first where order_date is not null),
last_sale as (
    select max(cast(order_date as date)) as l
    from (select order_date from order_lines union all select order_date from feed_lines)
),
lines as (
    select product_code, order_date, sales from order_lines
    union all
    select f.product_code, f.order_date, f.sales from feed_lines f, stored_last s
    where cast(f.order_date as date) > s.m
),
days as (
    select distinct c.date_actual from calendar_days c, hist_bounds b, last_sale l
    where c.date_actual between b.lo and l.l
),
products as (
    select distinct product_code from (
        select product_code from order_lines union all select product_code from order_line_feed)
),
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
select r.* from rolled r, stored_last s
where r.date_actual = (select min(c.date_actual) from calendar_days c where c.date_actual > s.m)
