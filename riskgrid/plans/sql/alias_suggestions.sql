-- The nearest alias for each offence text that equals none; ties take the alias listed last.
WITH texts AS (
  SELECT 'CA' AS city_code, primary_type AS raw_text, record_id AS id FROM typed_feed
  UNION ALL SELECT 'CB', crime_code_description, report_no FROM text_feed),
unknown AS (SELECT city_code, raw_text, count(DISTINCT id) AS n FROM texts
            WHERE raw_text NOT IN (SELECT alias FROM offense_aliases) GROUP BY ALL)
SELECT city_code, raw_text, n, alias, category, severity,
       CAST(levenshtein(upper(trim(raw_text, ' ')), upper(trim(alias, ' '))) AS INT) AS distance
FROM unknown, offense_aliases
QUALIFY row_number() OVER (PARTITION BY city_code, raw_text ORDER BY distance, listed_order DESC) = 1
