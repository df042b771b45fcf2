WITH medians AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM $newest_items
    WHERE price > 0
    GROUP BY product_id
)
SELECT order_id, order_item_id, product_id, price, median_price
FROM $newest_items
JOIN medians USING (product_id)
WHERE price > median_price * 10 OR price * 10 < median_price
