-- Premise group of each distinct raw premise text, plus null.
WITH {incident_ctes},
raw AS (SELECT location_description AS raw FROM typed_feed UNION SELECT premise_description FROM text_feed UNION SELECT NULL)
SELECT raw, coalesce(pm.locgroup, 'OTHER') AS locgroup FROM raw LEFT JOIN premise_map pm ON pm.alias = raw
