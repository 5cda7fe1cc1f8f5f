-- Distinct products on the lines at the earliest timestamp of each stored year and month.
select distinct l.year_id, l.month_id, l.product_code
from order_lines l
join (select year_id, month_id, min(order_date) as first_ts from order_lines group by all) f
  on l.year_id = f.year_id and l.month_id = f.month_id and l.order_date = f.first_ts
