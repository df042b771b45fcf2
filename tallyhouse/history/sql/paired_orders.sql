-- Each order of two consecutive batches with its row in both; a side that lacks it is null.
WITH earlier_side AS (
    SELECT later_date, earlier_date, order_id, stg_orders AS earlier
    FROM stg_orders JOIN $order_batch_pairs ON ingest_date = earlier_date
), later_side AS (
    SELECT later_date, earlier_date, order_id, stg_orders AS later
    FROM stg_orders JOIN $order_batch_pairs ON ingest_date = later_date
)
SELECT later_date, earlier_date, earlier, later
FROM earlier_side
FULL JOIN later_side USING (later_date, earlier_date, order_id)
