-- First load of the customer and leads database: every source row lands.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS snapshot_rows,
       CAST(count(*) AS BIGINT) AS landing_rows FROM customers
UNION ALL SELECT 'geolocation', count(*), count(*) FROM geolocation
UNION ALL SELECT 'leads_closed', count(*), count(*) FROM leads_closed
UNION ALL SELECT 'leads_qualified', count(*), count(*) FROM leads_qualified
