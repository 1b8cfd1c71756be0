-- Count, share and rank of each offence type and premise text in the typed feed.
WITH v AS (SELECT 'primary_type' AS column_name, primary_type AS value FROM typed_feed
           UNION ALL SELECT 'location_description', location_description FROM typed_feed),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INT) AS rank
FROM c
