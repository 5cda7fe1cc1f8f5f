-- Customer names sharing one key (NFC, trimmed, single-spaced, lower case).
with n as (
    select customer_name, count(*) as n,
        lower(trim(regexp_replace(nfc_normalize(customer_name), '\s+', ' ', 'g'))) as name_key
    from order_lines where customer_name is not null group by customer_name
)
select name_key, list_sort(list(customer_name)) as variants, sum(n) as n_lines
from n group by name_key having count(*) >= 2
