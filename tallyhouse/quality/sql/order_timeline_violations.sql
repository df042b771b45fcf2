WITH stages AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['order_purchase_ts', 'order_approved_at', 'order_delivered_carrier_date',
                   'order_delivered_customer_date']) AS stage,
           unnest([order_purchase_ts, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date]) AS reached
    FROM $current_orders
)
SELECT order_id, earlier.stage AS earlier_stage, later.stage AS later_stage,
       (epoch_us(earlier.reached) - epoch_us(later.reached)) // 1000000 AS seconds_early
FROM stages AS earlier
JOIN stages AS later USING (order_id)
WHERE earlier.place < later.place AND later.reached < earlier.reached
