-- Each advice request's tract mean forecast (2019 risk, as of 2020-02-01) against its city's mean of tract means.
WITH {incident_ctes},
{request_ctes},
tract_means AS (
  SELECT t.tract_geoid, t.city_code, coalesce(sum(c.v), 0) / 2016 AS tract_mean
  FROM forecast_tracts t LEFT JOIN forecast_cells c USING (tract_geoid) GROUP BY ALL),
city_means AS (SELECT city_code, avg(tract_mean) AS city_mean FROM tract_means GROUP BY city_code)
SELECT l.request_id, l.tract_geoid, t.tract_mean, c.city_mean,
       CASE WHEN c.city_mean <> 0 THEN 100 * (t.tract_mean - c.city_mean) / c.city_mean END AS pct
FROM located l LEFT JOIN tract_means t USING (tract_geoid) LEFT JOIN city_means c ON c.city_code = t.city_code
