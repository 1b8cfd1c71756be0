-- Forecast of November 2018 to October 2019: each tract's risk of the same month a year before, over its 168 weekday-hour cells.
WITH {incident_ctes},
sums AS (
  SELECT i.tract_geoid, i.year + 1 AS year, i.month, sum(i.severity) / max(p.population) / 168 AS risk
  FROM incidents i JOIN populated p USING (tract_geoid)
  WHERE i.datetime >= TIMESTAMP '2017-11-01' AND i.datetime < TIMESTAMP '2018-11-01'
  GROUP BY ALL),
months AS (SELECT CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month
           FROM (SELECT unnest(generate_series(TIMESTAMP '2018-11-01', TIMESTAMP '2019-10-01', INTERVAL 1 MONTH)) AS m)),
filled AS (
  SELECT a.city_code, a.tract_geoid, m.year, m.month,
         CASE WHEN a.tract_geoid IN (SELECT tract_geoid FROM sums) THEN coalesce(s.risk, 0) END AS risk
  FROM areas a CROSS JOIN months m LEFT JOIN sums s USING (tract_geoid, year, month))
SELECT *, risk / max(risk) OVER (PARTITION BY city_code) AS intensity FROM filled
