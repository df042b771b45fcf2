SELECT * EXCLUDE sort_position FROM $orders_sorted_export ORDER BY sort_position LIMIT 5
