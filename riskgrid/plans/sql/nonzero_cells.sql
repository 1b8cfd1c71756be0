-- Per populated tract: weekday-grain cells of 2014-2019 with non-zero risk, all its cells, and whether none is non-zero.
WITH {incident_ctes},
cells AS (
  SELECT i.tract_geoid, i.year, i.month, i.dow, sum(i.severity) / max(p.population) AS risk
  FROM incidents i JOIN populated p USING (tract_geoid)
  WHERE i.year BETWEEN 2014 AND 2019
  GROUP BY ALL),
busy AS (SELECT tract_geoid, count(*) AS nonzero FROM cells WHERE risk <> 0 GROUP BY ALL)
SELECT p.tract_geoid, CAST(coalesce(b.nonzero, 0) AS BIGINT) AS nonzero, CAST(6 * 12 * 7 AS BIGINT) AS cells,
       coalesce(b.nonzero, 0) = 0 AS empty
FROM populated p LEFT JOIN busy b USING (tract_geoid)
