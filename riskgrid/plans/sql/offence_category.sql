-- Category and severity of each distinct raw offence text.
WITH {incident_ctes},
raw AS (SELECT primary_type AS raw FROM typed_feed UNION SELECT crime_code_description FROM text_feed)
SELECT raw, coalesce(o.category, od.category) AS category, coalesce(o.severity, od.severity) AS severity
FROM raw LEFT JOIN offence_map o ON o.alias = raw CROSS JOIN offence_default od
