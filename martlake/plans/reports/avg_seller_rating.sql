-- Mean review score per seller over the reviews of orders holding the seller's items.
WITH links AS (
    SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
)
SELECT l.seller_id,
       CAST(avg(r.review_score) AS DOUBLE) AS avg_review_score,
       CAST(count(r.review_score) AS BIGINT) AS review_count
FROM links l
JOIN order_reviews r ON l.order_id = r.order_id
GROUP BY 1
ORDER BY avg_review_score DESC NULLS LAST, l.seller_id ASC
