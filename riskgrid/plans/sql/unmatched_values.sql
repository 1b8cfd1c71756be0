-- Raw offence and premise texts matching no alias exactly, with how many rows carry them.
WITH offences AS (SELECT primary_type AS value FROM typed_feed UNION ALL SELECT crime_code_description FROM text_feed),
premises AS (SELECT location_description AS value FROM typed_feed UNION ALL SELECT premise_description FROM text_feed)
SELECT 'offence' AS source, value, count(*) AS n FROM offences
WHERE value IS NOT NULL AND value NOT IN (SELECT alias FROM offense_aliases WHERE alias IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'premise', value, count(*) FROM premises
WHERE value IS NOT NULL AND value NOT IN (SELECT alias FROM premise_aliases WHERE alias IS NOT NULL) GROUP BY value
