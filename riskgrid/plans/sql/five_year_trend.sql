-- Each advice request's tract incident rate in 2014 and 2019, the change in percent and its direction.
WITH {incident_ctes},
{request_ctes},
counts AS (SELECT tract_geoid, year, count(*) AS n FROM incidents WHERE year IN (2014, 2019) GROUP BY ALL),
rates AS (
  SELECT p.tract_geoid,
         coalesce((SELECT n FROM counts c WHERE c.tract_geoid = p.tract_geoid AND c.year = 2014), 0) / p.population AS old_rate,
         coalesce((SELECT n FROM counts c WHERE c.tract_geoid = p.tract_geoid AND c.year = 2019), 0) / p.population AS new_rate
  FROM populated p),
j AS (
  SELECT l.request_id, l.tract_geoid, r.old_rate, r.new_rate,
         CASE WHEN r.old_rate <> 0 THEN 100 * (r.new_rate - r.old_rate) / r.old_rate END AS change_pct
  FROM located l LEFT JOIN rates r USING (tract_geoid))
SELECT request_id, tract_geoid, old_rate, new_rate, change_pct,
       CASE WHEN change_pct > 0 THEN 'increase' WHEN change_pct < 0 THEN 'decrease' WHEN change_pct = 0 THEN 'same' END AS direction
FROM j
