with firsts as (
  select customer_name, date_trunc('month', min(order_date))::date as cohort_month from order_lines where customer_name is not null group by 1),
cohorts as (select cohort_month, count(*) as cohort_size from firsts group by 1),
months as (
  select unnest(generate_series((select min(cohort_month) from firsts), (select max(date_trunc('month', order_date)) from order_lines), interval 1 month))::date as month),
grid as (select cohort_month, cohort_size, month from cohorts join months on month >= cohort_month),
sold as (
  select cohort_month, date_trunc('month', order_date)::date as month, count(distinct customer_name) as active, sum(sales) as sales
  from order_lines join firsts using (customer_name) group by 1, 2)
select cohort_month, datediff('month', cohort_month, month)::int as months_since, cohort_size, coalesce(active, 0) as active_customers,
       coalesce(sales, 0) as total_sales,
       sum(coalesce(sales, 0)) over (partition by cohort_month order by month)::double / cohort_size as value_per_customer
from grid left join sold using (cohort_month, month)
