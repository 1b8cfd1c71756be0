-- Errors of the forecast made from 2017-11..2018-10 against the incidents twelve months later.
WITH {incident_ctes},
cells AS (SELECT i.tract_geoid, i.year * 12 + i.month - 1 AS mth, i.dow, i.hour, sum(i.severity) / max(p.population) AS risk
          FROM incidents i JOIN populated p USING (tract_geoid) GROUP BY ALL),
grid AS (SELECT t.tract_geoid, a.city_code, m.mth, d.dow, h.hour
         FROM (SELECT DISTINCT tract_geoid FROM cells WHERE mth BETWEEN 2017 * 12 + 10 AND 2018 * 12 + 9) t
         JOIN areas a USING (tract_geoid)
         CROSS JOIN (SELECT unnest(range(2018 * 12 + 10, 2019 * 12 + 10)) AS mth) m
         CROSS JOIN (SELECT unnest(range(0, 7)) AS dow) d CROSS JOIN (SELECT unnest(range(0, 24)) AS hour) h),
pairs AS (SELECT g.city_code, g.mth, g.dow, g.hour, coalesce(f.risk, 0) AS f, coalesce(c.risk, 0) AS a
          FROM grid g
          LEFT JOIN cells f ON f.tract_geoid = g.tract_geoid AND f.mth = g.mth - 12 AND f.dow = g.dow AND f.hour = g.hour
          LEFT JOIN cells c ON c.tract_geoid = g.tract_geoid AND c.mth = g.mth AND c.dow = g.dow AND c.hour = g.hour
          WHERE g.mth <= (SELECT max(year * 12 + month - 1) FROM incidents i WHERE i.city_code = g.city_code)),
per_cell AS (SELECT city_code, mth, dow, hour, count(*) AS n, sum((f - a) ** 2) AS sse, sum(abs(f - a)) AS sae,
                    CASE WHEN min(a) < max(a) THEN 1 - sum((f - a) ** 2) / (var_pop(a) * count(*)) END AS r2
             FROM pairs GROUP BY ALL)
SELECT city_code, CAST(mth // 12 AS INT) AS year, CAST(mth % 12 + 1 AS INT) AS month, CAST(sum(n) AS BIGINT) AS n,
       sum(sse) / sum(n) AS mse, sqrt(sum(sse) / sum(n)) AS rmse, sum(sae) / sum(n) AS mae, avg(r2) AS r2
FROM per_cell GROUP BY city_code, mth
