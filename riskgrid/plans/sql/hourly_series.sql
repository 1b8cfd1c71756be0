-- Gap-free hourly risk per populated tract for the 2015-2017 training and 2018 test ranges; within
-- each range, incident hours not below twenty population deviations of that range's incident hours become 0.
WITH {incident_ctes},
ranges AS (SELECT * FROM (VALUES ('train', 2015, 2017), ('test', 2018, 2018)) r(range, y0, y1)),
cells AS (
  SELECT r.range, i.tract_geoid, date_trunc('hour', i.datetime) AS datetime, sum(i.severity) / max(p.population) AS risk
  FROM incidents i JOIN populated p USING (tract_geoid) JOIN ranges r ON i.year BETWEEN r.y0 AND r.y1
  GROUP BY ALL),
bounds AS (SELECT range, 20 * coalesce(stddev_pop(risk), 0) AS b FROM cells GROUP BY range),
spine AS (
  SELECT r.range, p.tract_geoid,
         unnest(generate_series(make_timestamp(r.y0, 1, 1, 0, 0, 0), make_timestamp(r.y1, 12, 31, 23, 0, 0),
                                INTERVAL 1 HOUR)) AS datetime
  FROM ranges r CROSS JOIN populated p)
SELECT s.range, s.tract_geoid, s.datetime,
       CASE WHEN c.risk < coalesce(b.b, 0) THEN c.risk ELSE 0.0 END AS risk
FROM spine s
LEFT JOIN cells c ON c.range = s.range AND c.tract_geoid = s.tract_geoid AND c.datetime = s.datetime
LEFT JOIN bounds b ON b.range = s.range
