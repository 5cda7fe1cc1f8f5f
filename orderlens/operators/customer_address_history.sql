with lines as (
    select *, lower(trim(regexp_replace(nfc_normalize(customer_name), '\s+', ' ', 'g'))) as name_key
    from order_lines where customer_name is not null
),
changes as (
    select *, row_number() over w as place,
        case when lag(1) over w = 1 and country is not distinct from lag(country) over w and city is not distinct from lag(city) over w
            and address_line1 is not distinct from lag(address_line1) over w then 0 else 1 end as new
    from lines window w as (partition by name_key order by order_date, order_number, order_line_number, country, city, address_line1)
),
numbered as (select *, sum(new) over (partition by name_key order by place) as stay_no from changes),
spellings as (
    select name_key, customer_name from lines group by name_key, customer_name
    qualify row_number() over (partition by name_key order by count(*) desc, customer_name) = 1
),
states as (
    select name_key, stay_no, state from numbered where state is not null group by name_key, stay_no, state
    qualify row_number() over (partition by name_key, stay_no order by count(*) desc, state) = 1
),
codes as (
    select name_key, stay_no, postal_code from numbered where postal_code is not null group by name_key, stay_no, postal_code
    qualify row_number() over (partition by name_key, stay_no order by count(*) desc, postal_code) = 1
),
territories as (
    select name_key, stay_no, territory from numbered where territory is not null group by name_key, stay_no, territory
    qualify row_number() over (partition by name_key, stay_no order by count(*) desc, territory) = 1
),
stays as (
    select name_key, stay_no, any_value(address_line1) as address_line1, any_value(city) as city, any_value(country) as country,
        min(order_date) as valid_from, count(distinct order_number) as n_orders, coalesce(sum(sales), 0)::decimal(28, 2) as total_sales
    from numbered group by name_key, stay_no
)
select name_key, stay_no::int as stay_no, customer_name, address_line1, city, state, postal_code, country, territory, valid_from,
    lead(valid_from) over (partition by name_key order by stay_no) as valid_to, n_orders, total_sales
from stays join spellings using (name_key) left join states using (name_key, stay_no)
left join codes using (name_key, stay_no) left join territories using (name_key, stay_no)
