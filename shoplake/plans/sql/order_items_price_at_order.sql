-- uses: int_order_items_promos, stg_orders, product_price_history
SELECT l.order_items_id, l.order_id, l.product_id, l.quantity, o.order_created_at,
       v.valid_from AS price_valid_from, v.price AS price_at_order, p.price AS price_now,
       CAST(v.price * l.quantity AS decimal(23,2)) AS list_value
FROM int_order_items_promos l
LEFT JOIN (SELECT order_id, arg_max(struct_pack(t := order_created_at), date_load).t AS order_created_at FROM stg_orders GROUP BY order_id) o ON o.order_id = l.order_id
LEFT JOIN product_price_history v ON v.product_id = l.product_id AND o.order_created_at >= v.valid_from
     AND (v.valid_to IS NULL OR o.order_created_at < v.valid_to)
LEFT JOIN product_price_history p ON p.product_id = l.product_id AND p.valid_to IS NULL
