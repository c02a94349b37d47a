-- Words of bad and good reviews per product category, each review counted once for each of its words.
WITH rated AS (
    SELECT order_id, review_score < 3 AS bad, list_distinct(regexp_extract_all(
        nfc_normalize(lower(concat_ws(chr(10), review_comment_title, review_comment_message))), '\p{L}[\p{L}\p{M}]*')) AS words
    FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IN (1, 2, 4, 5)
),
categories AS (
    SELECT DISTINCT i.order_id, coalesce(p.product_category_name, 'unknown') AS product_category_name
    FROM order_items i JOIN products p ON i.product_id = p.product_id
),
filed AS (
    SELECT c.product_category_name, r.bad, r.words FROM rated r JOIN categories c ON r.order_id = c.order_id
    WHERE len(r.words) > 0
),
totals AS (
    SELECT product_category_name, count_if(bad) AS b, count_if(NOT bad) AS g FROM filed GROUP BY 1
),
counted AS (
    SELECT product_category_name, word, count_if(bad) AS bad_reviews, count_if(NOT bad) AS good_reviews
    FROM (SELECT product_category_name, bad, unnest(words) AS word FROM filed) GROUP BY 1, 2
)
SELECT product_category_name, word, CAST(bad_reviews AS BIGINT) AS bad_reviews, CAST(good_reviews AS BIGINT) AS good_reviews,
       ((bad_reviews + 1) / (b + 2)) / ((good_reviews + 1) / (g + 2)) AS weight
FROM counted JOIN totals USING (product_category_name)
