SELECT order_id, order_item_id, ingest_date, price,
       (SELECT min(ingest_date) FROM stg_orders WHERE order_id = items.order_id AND ingest_date > items.ingest_date)
           AS resolved_ingest_date
FROM $items_with_order_header AS items
WHERE NOT has_order
