-- Rows per value, null included, for the categorical order-line columns.
select 'status' as column_name, cast(status as varchar) as value, count(*) as n from order_lines group by status
union all
select 'deal_size' as column_name, cast(deal_size as varchar) as value, count(*) as n from order_lines group by deal_size
union all
select 'product_line' as column_name, cast(product_line as varchar) as value, count(*) as n from order_lines group by product_line
union all
select 'territory' as column_name, cast(territory as varchar) as value, count(*) as n from order_lines group by territory
union all
select 'country' as column_name, cast(country as varchar) as value, count(*) as n from order_lines group by country
union all
select 'qtr_id' as column_name, cast(qtr_id as varchar) as value, count(*) as n from order_lines group by qtr_id
union all
select 'month_id' as column_name, cast(month_id as varchar) as value, count(*) as n from order_lines group by month_id
union all
select 'year_id' as column_name, cast(year_id as varchar) as value, count(*) as n from order_lines group by year_id
