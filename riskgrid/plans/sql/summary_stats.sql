-- Per city: count, extremes, mean, population deviation and median of 2014-2019 cell risks.
WITH {incident_ctes},
cells AS (
  SELECT i.tract_geoid, max(p.city_code) AS city_code, sum(i.severity) / max(p.population) AS risk
  FROM incidents i JOIN populated p USING (tract_geoid)
  WHERE i.year BETWEEN 2014 AND 2019
  GROUP BY i.tract_geoid, i.year, i.month, i.dow, i.hour)
SELECT city_code, count(risk) AS n, min(risk) AS min, max(risk) AS max, avg(risk) AS mean,
       stddev_pop(risk) AS std, median(risk) AS median
FROM cells GROUP BY city_code
