-- Quartile scores of recency, order count and total sales per named customer: 1 plus
-- the number of exact quartile cut points (interpolated) the customer is strictly
-- better than; lower recency is better.
with m as (
    select customer_name,
           datediff('day', max(order_date)::date,
                    (select max(order_date::date) from order_lines)) as recency_days,
           count(distinct order_number) as n_orders,
           coalesce(sum(sales), 0) as total_sales
    from order_lines where customer_name is not null group by customer_name
),
q as (
    select quantile_cont(recency_days::double, [0.25, 0.5, 0.75]) as r,
           quantile_cont(n_orders::double, [0.25, 0.5, 0.75]) as f,
           quantile_cont(total_sales::double, [0.25, 0.5, 0.75]) as v
    from m
),
s as (
    select m.*,
           1 + (recency_days < r[1])::int + (recency_days < r[2])::int + (recency_days < r[3])::int as r_score,
           1 + (n_orders > f[1])::int + (n_orders > f[2])::int + (n_orders > f[3])::int as f_score,
           1 + (total_sales::double > v[1])::int + (total_sales::double > v[2])::int
             + (total_sales::double > v[3])::int as m_score
    from m, q
)
select *, r_score::varchar || f_score::varchar || m_score::varchar as rfm_cell from s
