-- Differences between the stored rollup caught up with the feed and a full rebuild.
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
),
hist_days as (
    select distinct c.date_actual from calendar_days c, hist_bounds b where c.date_actual between b.lo and b.hi
),
hist_products as (select distinct product_code from order_lines),
hist_sums as (
    select product_code, cast(order_date as date) as d, sum(sales) as s
    from order_lines where product_code is not null group by all
),
hist_rolled as (
    select date_actual, product_code, total_sales,
        cast(sum(total_sales) over (partition by product_code order by date_actual
            rows between unbounded preceding and current row) as decimal(28,2)) as sales_to_date,
        cast(sum(total_sales) over (partition by product_code order by date_actual
            range between interval 44 days preceding and current row) as decimal(28,2)) as sales_45d
    from (
        select d.date_actual, p.product_code, cast(coalesce(s.s, 0) as decimal(28,2)) as total_sales
        from hist_days d cross join hist_products p
        left join hist_sums s on s.d = d.date_actual and s.product_code = p.product_code
    )
),
stored_rows as (
    select r.* from rolled r, stored_last s where r.date_actual > s.m
    union all
    select date_actual, product_code, total_sales, sales_to_date, sales_45d from hist_rolled
),
all_lines as (
    select product_code, order_date, sales from order_lines
    union all
    select product_code, order_date, sales from feed_lines
),
rb_bounds as (select min(cast(order_date as date)) as lo, max(cast(order_date as date)) as hi from all_lines),
rb_days as (
    select distinct c.date_actual from calendar_days c, rb_bounds b where c.date_actual between b.lo and b.hi
),
rb_products as (select distinct product_code from all_lines),
rb_sums as (
    select product_code, cast(order_date as date) as d, sum(sales) as s
    from all_lines where product_code is not null group by all
),
rebuilt as (
    select date_actual, product_code, total_sales,
        cast(sum(total_sales) over (partition by product_code order by date_actual
            rows between unbounded preceding and current row) as decimal(28,2)) as sales_to_date,
        cast(sum(total_sales) over (partition by product_code order by date_actual
            range between interval 44 days preceding and current row) as decimal(28,2)) as sales_45d
    from (
        select d.date_actual, p.product_code, cast(coalesce(s.s, 0) as decimal(28,2)) as total_sales
        from rb_days d cross join rb_products p
        left join rb_sums s on s.d = d.date_actual and s.product_code = p.product_code
    )
)
select coalesce(s.date_actual, r.date_actual) as date_actual,
    case when s.date_actual is not null then s.product_code else r.product_code end as product_code,
    s.total_sales as stored_total_sales, r.total_sales as rebuilt_total_sales,
    s.sales_to_date as stored_sales_to_date, r.sales_to_date as rebuilt_sales_to_date,
    s.sales_45d as stored_sales_45d, r.sales_45d as rebuilt_sales_45d
from stored_rows s
full outer join rebuilt r on s.date_actual = r.date_actual and s.product_code is not distinct from r.product_code
where s.date_actual is null or r.date_actual is null
    or s.total_sales is distinct from r.total_sales
    or s.sales_to_date is distinct from r.sales_to_date
    or s.sales_45d is distinct from r.sales_45d
