-- Per order-line column: nulls, distinct non-null values, modal value (ties: smallest) and its count.
select num_nulls, num_unique_values, modal_value, modal_n, column_name from (
select 'order_number' as column_name,
    count(*) filter (where order_number is null) as num_nulls,
    count(distinct order_number) as num_unique_values,
    (select cast(order_number as varchar) from order_lines where order_number is not null group by order_number order by count(*) desc, order_number limit 1) as modal_value,
    coalesce((select count(*) from order_lines where order_number is not null group by order_number order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'quantity_ordered' as column_name,
    count(*) filter (where quantity_ordered is null) as num_nulls,
    count(distinct quantity_ordered) as num_unique_values,
    (select cast(quantity_ordered as varchar) from order_lines where quantity_ordered is not null group by quantity_ordered order by count(*) desc, quantity_ordered limit 1) as modal_value,
    coalesce((select count(*) from order_lines where quantity_ordered is not null group by quantity_ordered order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'price_each' as column_name,
    count(*) filter (where price_each is null) as num_nulls,
    count(distinct price_each) as num_unique_values,
    (select cast(price_each as varchar) from order_lines where price_each is not null group by price_each order by count(*) desc, price_each limit 1) as modal_value,
    coalesce((select count(*) from order_lines where price_each is not null group by price_each order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'order_line_number' as column_name,
    count(*) filter (where order_line_number is null) as num_nulls,
    count(distinct order_line_number) as num_unique_values,
    (select cast(order_line_number as varchar) from order_lines where order_line_number is not null group by order_line_number order by count(*) desc, order_line_number limit 1) as modal_value,
    coalesce((select count(*) from order_lines where order_line_number is not null group by order_line_number order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'sales' as column_name,
    count(*) filter (where sales is null) as num_nulls,
    count(distinct sales) as num_unique_values,
    (select cast(sales as varchar) from order_lines where sales is not null group by sales order by count(*) desc, sales limit 1) as modal_value,
    coalesce((select count(*) from order_lines where sales is not null group by sales order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'order_date' as column_name,
    count(*) filter (where order_date is null) as num_nulls,
    count(distinct order_date) as num_unique_values,
    (select strftime(order_date, '%Y-%m-%d %H:%M:%S') from order_lines where order_date is not null group by order_date order by count(*) desc, order_date limit 1) as modal_value,
    coalesce((select count(*) from order_lines where order_date is not null group by order_date order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'status' as column_name,
    count(*) filter (where status is null) as num_nulls,
    count(distinct status) as num_unique_values,
    (select cast(status as varchar) from order_lines where status is not null group by status order by count(*) desc, status limit 1) as modal_value,
    coalesce((select count(*) from order_lines where status is not null group by status order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'qtr_id' as column_name,
    count(*) filter (where qtr_id is null) as num_nulls,
    count(distinct qtr_id) as num_unique_values,
    (select cast(qtr_id as varchar) from order_lines where qtr_id is not null group by qtr_id order by count(*) desc, qtr_id limit 1) as modal_value,
    coalesce((select count(*) from order_lines where qtr_id is not null group by qtr_id order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'month_id' as column_name,
    count(*) filter (where month_id is null) as num_nulls,
    count(distinct month_id) as num_unique_values,
    (select cast(month_id as varchar) from order_lines where month_id is not null group by month_id order by count(*) desc, month_id limit 1) as modal_value,
    coalesce((select count(*) from order_lines where month_id is not null group by month_id order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'year_id' as column_name,
    count(*) filter (where year_id is null) as num_nulls,
    count(distinct year_id) as num_unique_values,
    (select cast(year_id as varchar) from order_lines where year_id is not null group by year_id order by count(*) desc, year_id limit 1) as modal_value,
    coalesce((select count(*) from order_lines where year_id is not null group by year_id order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'product_line' as column_name,
    count(*) filter (where product_line is null) as num_nulls,
    count(distinct product_line) as num_unique_values,
    (select cast(product_line as varchar) from order_lines where product_line is not null group by product_line order by count(*) desc, product_line limit 1) as modal_value,
    coalesce((select count(*) from order_lines where product_line is not null group by product_line order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'msrp' as column_name,
    count(*) filter (where msrp is null) as num_nulls,
    count(distinct msrp) as num_unique_values,
    (select cast(msrp as varchar) from order_lines where msrp is not null group by msrp order by count(*) desc, msrp limit 1) as modal_value,
    coalesce((select count(*) from order_lines where msrp is not null group by msrp order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'product_code' as column_name,
    count(*) filter (where product_code is null) as num_nulls,
    count(distinct product_code) as num_unique_values,
    (select cast(product_code as varchar) from order_lines where product_code is not null group by product_code order by count(*) desc, product_code limit 1) as modal_value,
    coalesce((select count(*) from order_lines where product_code is not null group by product_code order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'customer_name' as column_name,
    count(*) filter (where customer_name is null) as num_nulls,
    count(distinct customer_name) as num_unique_values,
    (select cast(customer_name as varchar) from order_lines where customer_name is not null group by customer_name order by count(*) desc, customer_name limit 1) as modal_value,
    coalesce((select count(*) from order_lines where customer_name is not null group by customer_name order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'phone' as column_name,
    count(*) filter (where phone is null) as num_nulls,
    count(distinct phone) as num_unique_values,
    (select cast(phone as varchar) from order_lines where phone is not null group by phone order by count(*) desc, phone limit 1) as modal_value,
    coalesce((select count(*) from order_lines where phone is not null group by phone order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'address_line1' as column_name,
    count(*) filter (where address_line1 is null) as num_nulls,
    count(distinct address_line1) as num_unique_values,
    (select cast(address_line1 as varchar) from order_lines where address_line1 is not null group by address_line1 order by count(*) desc, address_line1 limit 1) as modal_value,
    coalesce((select count(*) from order_lines where address_line1 is not null group by address_line1 order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'address_line2' as column_name,
    count(*) filter (where address_line2 is null) as num_nulls,
    count(distinct address_line2) as num_unique_values,
    (select cast(address_line2 as varchar) from order_lines where address_line2 is not null group by address_line2 order by count(*) desc, address_line2 limit 1) as modal_value,
    coalesce((select count(*) from order_lines where address_line2 is not null group by address_line2 order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'city' as column_name,
    count(*) filter (where city is null) as num_nulls,
    count(distinct city) as num_unique_values,
    (select cast(city as varchar) from order_lines where city is not null group by city order by count(*) desc, city limit 1) as modal_value,
    coalesce((select count(*) from order_lines where city is not null group by city order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'state' as column_name,
    count(*) filter (where state is null) as num_nulls,
    count(distinct state) as num_unique_values,
    (select cast(state as varchar) from order_lines where state is not null group by state order by count(*) desc, state limit 1) as modal_value,
    coalesce((select count(*) from order_lines where state is not null group by state order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'postal_code' as column_name,
    count(*) filter (where postal_code is null) as num_nulls,
    count(distinct postal_code) as num_unique_values,
    (select cast(postal_code as varchar) from order_lines where postal_code is not null group by postal_code order by count(*) desc, postal_code limit 1) as modal_value,
    coalesce((select count(*) from order_lines where postal_code is not null group by postal_code order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'country' as column_name,
    count(*) filter (where country is null) as num_nulls,
    count(distinct country) as num_unique_values,
    (select cast(country as varchar) from order_lines where country is not null group by country order by count(*) desc, country limit 1) as modal_value,
    coalesce((select count(*) from order_lines where country is not null group by country order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'territory' as column_name,
    count(*) filter (where territory is null) as num_nulls,
    count(distinct territory) as num_unique_values,
    (select cast(territory as varchar) from order_lines where territory is not null group by territory order by count(*) desc, territory limit 1) as modal_value,
    coalesce((select count(*) from order_lines where territory is not null group by territory order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'contact_last_name' as column_name,
    count(*) filter (where contact_last_name is null) as num_nulls,
    count(distinct contact_last_name) as num_unique_values,
    (select cast(contact_last_name as varchar) from order_lines where contact_last_name is not null group by contact_last_name order by count(*) desc, contact_last_name limit 1) as modal_value,
    coalesce((select count(*) from order_lines where contact_last_name is not null group by contact_last_name order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'contact_first_name' as column_name,
    count(*) filter (where contact_first_name is null) as num_nulls,
    count(distinct contact_first_name) as num_unique_values,
    (select cast(contact_first_name as varchar) from order_lines where contact_first_name is not null group by contact_first_name order by count(*) desc, contact_first_name limit 1) as modal_value,
    coalesce((select count(*) from order_lines where contact_first_name is not null group by contact_first_name order by count(*) desc limit 1), 0) as modal_n
from order_lines
union all
select 'deal_size' as column_name,
    count(*) filter (where deal_size is null) as num_nulls,
    count(distinct deal_size) as num_unique_values,
    (select cast(deal_size as varchar) from order_lines where deal_size is not null group by deal_size order by count(*) desc, deal_size limit 1) as modal_value,
    coalesce((select count(*) from order_lines where deal_size is not null group by deal_size order by count(*) desc limit 1), 0) as modal_n
from order_lines
)
