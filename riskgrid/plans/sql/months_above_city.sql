-- Per advice request and month offset: tract and city mean forecast, whether the tract is above, and whether never above.
WITH {incident_ctes},
{request_ctes},
tract_month AS (
  SELECT t.tract_geoid, t.city_code, m.month_offset,
         coalesce((SELECT sum(v) FROM forecast_cells c WHERE c.tract_geoid = t.tract_geoid AND c.month_offset = m.month_offset), 0) / 168 AS tract_mean
  FROM forecast_tracts t CROSS JOIN (SELECT unnest(range(0, 12)) AS month_offset) m),
city_month AS (SELECT city_code, month_offset, avg(tract_mean) AS city_mean FROM tract_month GROUP BY ALL),
rows AS (
  SELECT l.request_id, CAST(m.month_offset AS INT) AS month_offset, t.tract_mean, c.city_mean,
         t.tract_mean > c.city_mean AS above
  FROM located l CROSS JOIN (SELECT unnest(range(0, 12)) AS month_offset) m
  LEFT JOIN tract_month t ON t.tract_geoid = l.tract_geoid AND t.month_offset = m.month_offset
  LEFT JOIN city_month c ON c.city_code = t.city_code AND c.month_offset = m.month_offset)
SELECT request_id, month_offset, tract_mean, city_mean, above,
       NOT bool_or(above) OVER (PARTITION BY request_id) AS safer_all_year
FROM rows
