-- Violence and personal/property/other class, with their codes, of each distinct raw offence text.
WITH {incident_ctes},
raw AS (SELECT primary_type AS raw FROM typed_feed UNION SELECT crime_code_description FROM text_feed),
classed AS (
  SELECT raw, coalesce(o.violence, od.violence) AS violence, coalesce(o.ppo, od.ppo) AS ppo
  FROM raw LEFT JOIN offence_map o ON o.alias = raw CROSS JOIN offence_default od)
SELECT raw, violence, ppo,
       CAST(CASE violence WHEN 'NON_VIOLENT' THEN 0 WHEN 'VIOLENT' THEN 1 END AS INT) AS violence_code,
       CAST(CASE ppo WHEN 'PERSONAL' THEN 0 WHEN 'PROPERTY' THEN 1 WHEN 'OTHER' THEN 2 END AS INT) AS ppo_code
FROM classed
