-- Per arrival batch: rows, rows dated before their arrival day, and the largest delay in days.
select batch_id, count(*) as n_rows,
    count(*) filter (where cast(order_date as date) < cast(arrived_at as date)) as n_late,
    max(date_diff('day', cast(order_date as date), cast(arrived_at as date)))
        filter (where cast(order_date as date) < cast(arrived_at as date))::integer as max_days_late
from order_line_feed group by batch_id
