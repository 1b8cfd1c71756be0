-- Relative fall of each populated tract's yearly incident rate from 2014 to 2019.
WITH {incident_ctes},
counts AS (SELECT tract_geoid, year, count(*) AS n FROM incidents WHERE year IN (2014, 2019) GROUP BY ALL),
rates AS (
  SELECT p.tract_geoid,
         coalesce((SELECT n FROM counts c WHERE c.tract_geoid = p.tract_geoid AND c.year = 2014), 0) / p.population AS old_rate,
         coalesce((SELECT n FROM counts c WHERE c.tract_geoid = p.tract_geoid AND c.year = 2019), 0) / p.population AS new_rate
  FROM populated p)
SELECT tract_geoid, old_rate, new_rate,
       CASE WHEN old_rate = 0 AND new_rate = 0 THEN NULL
            WHEN old_rate = 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE (old_rate - new_rate) / old_rate END AS change
FROM rates
