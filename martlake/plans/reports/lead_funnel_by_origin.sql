-- Leads, wins, sellers and their revenue per marketing origin, each counted on its own.
WITH leads AS (
    SELECT q.origin, q.first_contact_date, c.mql_id IS NOT NULL AS won, c.won_date, c.seller_id
    FROM leads_qualified q LEFT JOIN leads_closed c ON q.mql_id = c.mql_id
),
sold AS (
    SELECT l.origin, sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS revenue
    FROM (SELECT DISTINCT origin, seller_id FROM leads WHERE seller_id IS NOT NULL) l
    JOIN order_items i ON i.seller_id = l.seller_id GROUP BY 1
)
SELECT l.origin, count(*) AS leads, count(*) FILTER (l.won) AS won, count(*) FILTER (l.won) / count(*) AS win_rate,
       avg(date_diff('day', l.first_contact_date, CAST(l.won_date AS DATE))) AS avg_days_to_win,
       count(DISTINCT l.seller_id) AS sellers, CAST(coalesce(any_value(s.revenue), 0) AS DECIMAL(38,9)) AS revenue
FROM leads l LEFT JOIN sold s ON l.origin IS NOT DISTINCT FROM s.origin
GROUP BY 1
