-- uses: fact_order_items, dim_shipping_service
WITH o AS (
  SELECT shipping_service_sk, order_id, min(order_created_at) AS created, max(estimated_delivery_at) AS estimated,
         max(delivered_at) AS delivered, max(shipping_cost_order) AS shipping, sum(order_total_line) AS total
  FROM fact_order_items GROUP BY shipping_service_sk, order_id
), m AS (
  SELECT *,
    CAST(timezone('UTC', delivered) AS DATE) - CAST(timezone('UTC', created) AS DATE) AS days,
    CASE WHEN delivered IS NULL OR estimated IS NULL THEN NULL WHEN delivered <= estimated THEN 1 ELSE 0 END AS on_time,
    CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE CAST(shipping AS DOUBLE) / CAST(total AS DOUBLE) END AS pct
  FROM o
)
SELECT d.shipping_service_sk, d.shipping_service_id, d.shipping_service_name,
       CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(total) AS DECIMAL(36,4)) AS revenue_total,
       CAST(sum(shipping) AS DECIMAL(22,2)) AS shipping_cost_total,
       avg(pct) AS avg_shipping_cost_pct,
       avg(days) AS avg_days_to_deliver,
       avg(on_time) AS on_time_rate,
       CAST(row_number() OVER (ORDER BY count(*) DESC, d.shipping_service_id ASC NULLS LAST) AS INTEGER) AS rank_by_orders
FROM m LEFT JOIN dim_shipping_service d ON m.shipping_service_sk = d.shipping_service_sk
GROUP BY d.shipping_service_sk, d.shipping_service_id, d.shipping_service_name
