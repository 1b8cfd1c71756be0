-- Distinct values (null included) of three text columns of the free-text feed, with the count of non-null ones.
WITH vals AS (
  SELECT 'area_name' AS column_name, area_name AS value FROM text_feed
  UNION SELECT 'crime_code_description', crime_code_description FROM text_feed
  UNION SELECT 'premise_description', premise_description FROM text_feed)
SELECT column_name, value, count(value) OVER (PARTITION BY column_name) AS n_distinct FROM vals
