-- Calendar days between the first and the last order day of order_lines.
select distinct c.date_actual
from calendar_days c,
     (select min(cast(order_date as date)) as lo, max(cast(order_date as date)) as hi from order_lines) b
where c.date_actual between b.lo and b.hi
