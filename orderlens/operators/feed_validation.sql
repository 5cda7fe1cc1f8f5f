-- Each delivered feed row with the first failed check, if any.
select delivery_id, reason is null as is_valid, reason from (
    select delivery_id,
        case when order_date is null then 'missing_order_date'
             when product_code is null then 'missing_product'
             when customer_name is null then 'missing_customer'
             when quantity_ordered is null or quantity_ordered <= 0 then 'bad_quantity'
             when sales is null then 'missing_sales' end as reason
    from order_line_feed
)
