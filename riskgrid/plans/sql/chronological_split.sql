-- Timestamp risk rows ordered by time then tract; the last quarter is marked for validation.
WITH {incident_ctes},
risks AS (
  SELECT i.tract_geoid, i.datetime, sum(i.severity) / max(p.population) AS risk
  FROM incidents i JOIN populated p USING (tract_geoid)
  GROUP BY ALL),
ordered AS (SELECT *, row_number() OVER (ORDER BY datetime, tract_geoid) AS rn, count(*) OVER () AS n FROM risks)
SELECT tract_geoid, datetime, risk, CASE WHEN rn > n - floor(n * 0.25) THEN 'validation' ELSE 'training' END AS part
FROM ordered
