-- Orders, lines and sales of cancelled, on-hold or disputed lines, and their share of all sales.
select count(distinct case when status in ('Cancelled', 'On Hold', 'Disputed') then order_number end) as n_orders,
    count(case when status in ('Cancelled', 'On Hold', 'Disputed') then 1 end) as n_lines,
    cast(coalesce(sum(case when status in ('Cancelled', 'On Hold', 'Disputed') then sales end), 0) as decimal(28,2)) as disrupted_sales,
    coalesce(sum(case when status in ('Cancelled', 'On Hold', 'Disputed') then sales end), 0)::double
        / nullif(sum(sales)::double, 0) as share
from order_lines
