-- Products with 'unknown' for a missing category and measures rounded half away from zero.
SELECT product_id,
       coalesce(product_category_name, 'unknown') AS product_category_name,
       CAST(round(product_name_lenght) AS BIGINT) AS product_name_length,
       CAST(round(product_description_lenght) AS BIGINT) AS product_description_length,
       CAST(round(product_photos_qty) AS BIGINT) AS product_photos_qty,
       CAST(round(product_weight_g) AS BIGINT) AS product_weight_g,
       CAST(round(product_length_cm) AS BIGINT) AS product_length_cm,
       CAST(round(product_height_cm) AS BIGINT) AS product_height_cm,
       CAST(round(product_width_cm) AS BIGINT) AS product_width_cm
FROM products
