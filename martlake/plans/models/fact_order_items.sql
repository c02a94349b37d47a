-- One row per item row with price plus freight, NULLs read as 0.
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
       CAST(coalesce(price, 0) + coalesce(freight_value, 0) AS DECIMAL(38,9)) AS line_total
FROM order_items
