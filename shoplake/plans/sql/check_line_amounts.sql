-- uses: int_order_items_promos
SELECT order_items_id, order_id, shipping_cost_order, order_total_quantity, shipping_cost_unit, shipping_cost_line,
       promo_amount_order, promo_amount_unit, promo_amount_line
FROM int_order_items_promos
WHERE shipping_cost_order < 0 OR shipping_cost_unit < 0 OR shipping_cost_line < 0
   OR promo_amount_order < 0 OR promo_amount_unit < 0 OR promo_amount_line < 0
