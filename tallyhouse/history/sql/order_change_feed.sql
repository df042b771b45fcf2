WITH compared AS (
    SELECT later_date, earlier_date, coalesce(later, earlier) AS shown,
           CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           concat_ws(',',
               if(earlier.customer_id IS DISTINCT FROM later.customer_id, 'customer_id', NULL),
               if(earlier.order_status IS DISTINCT FROM later.order_status, 'order_status', NULL),
               if(earlier.order_purchase_ts IS DISTINCT FROM later.order_purchase_ts, 'order_purchase_ts', NULL),
               if(earlier.order_approved_at IS DISTINCT FROM later.order_approved_at, 'order_approved_at', NULL),
               if(earlier.order_delivered_carrier_date IS DISTINCT FROM later.order_delivered_carrier_date,
                  'order_delivered_carrier_date', NULL),
               if(earlier.order_delivered_customer_date IS DISTINCT FROM later.order_delivered_customer_date,
                  'order_delivered_customer_date', NULL),
               if(earlier.order_estimated_delivery_date IS DISTINCT FROM later.order_estimated_delivery_date,
                  'order_estimated_delivery_date', NULL)) AS differing
    FROM $paired_orders
)
SELECT later_date AS ingest_date, earlier_date AS previous_ingest_date, change_type,
       if(change_type = 'update', differing, NULL) AS changed_columns, shown.* EXCLUDE ingest_date
FROM compared
WHERE change_type <> 'update' OR differing <> ''
