-- Offence categories with their attributes and distinct premise key rows, as one dimension table.
SELECT 'offence' AS kind, category AS name, min(severity) AS severity, min(ppo) AS ppo, min(violence) AS violence,
       CAST(NULL AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(NULL AS VARCHAR) AS key3,
       CAST(NULL AS VARCHAR) AS locgroup
FROM offense_aliases GROUP BY category
UNION ALL
SELECT DISTINCT 'premise', key3, CAST(NULL AS INT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), key1, key2, key3, locgroup
FROM premise_aliases
