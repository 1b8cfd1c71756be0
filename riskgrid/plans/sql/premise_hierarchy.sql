-- Three-level premise key of each distinct raw premise text, plus null.
WITH {incident_ctes},
raw AS (SELECT location_description AS raw FROM typed_feed UNION SELECT premise_description FROM text_feed UNION SELECT NULL)
SELECT raw, coalesce(pm.key1, 'OTHER') AS key1, coalesce(pm.key2, 'OTHER') AS key2, coalesce(pm.key3, 'OTHER') AS key3
FROM raw LEFT JOIN premise_map pm ON pm.alias = raw
