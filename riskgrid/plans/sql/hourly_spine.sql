-- Every populated tract and hour of 2014-2019 with its summed risk, 0 where no incident falls.
WITH {incident_ctes},
cells AS (
  SELECT i.tract_geoid, date_trunc('hour', i.datetime) AS datetime, sum(i.severity) / max(p.population) AS risk
  FROM incidents i JOIN populated p USING (tract_geoid)
  WHERE i.year BETWEEN 2014 AND 2019
  GROUP BY ALL)
SELECT p.tract_geoid, h.datetime, coalesce(c.risk, 0.0) AS risk
FROM populated p
CROSS JOIN (SELECT unnest(range(TIMESTAMP '2014-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 HOUR)) AS datetime) h
LEFT JOIN cells c ON c.tract_geoid = p.tract_geoid AND c.datetime = h.datetime
