-- The most frequent spelling of each customer's and seller's city.
WITH typed AS (
    SELECT 'customer' AS party, customer_id AS party_id, customer_state AS state, customer_city AS typed FROM customers
    UNION ALL SELECT 'seller', seller_id, seller_state, seller_city FROM sellers
    UNION ALL SELECT NULL, NULL, geolocation_state, geolocation_city FROM geolocation
),
spelt AS (
    SELECT *, trim(regexp_replace(CASE
        WHEN trim(state) != '' AND regexp_matches(lower(typed), '-\s*' || lower(trim(state)) || '\s*$')
        THEN regexp_replace(typed, '-\s*[^-]*$', '') ELSE typed END, '\s+', ' ', 'g')) AS spelling
    FROM typed
),
plain AS (SELECT *, strip_accents(lower(nfc_normalize(replace(spelling, ' ', '')))) AS plain FROM spelt),
names AS (
    SELECT state, plain, spelling AS city FROM plain WHERE plain != '' GROUP BY state, plain, spelling
    QUALIFY row_number() OVER (PARTITION BY state, plain ORDER BY count(*) DESC, spelling) = 1
)
SELECT p.party, p.party_id, p.state, n.city
FROM plain p LEFT JOIN names n ON n.state IS NOT DISTINCT FROM p.state AND n.plain = p.plain
WHERE p.party IS NOT NULL
