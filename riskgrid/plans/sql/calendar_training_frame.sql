-- City CA's tracts and every hour of 2015-2016 and 2017-2018 with its monthly cell's risk and the tract's bits.
WITH {incident_ctes},
tracts AS (SELECT tract_geoid, row_number() OVER (ORDER BY tract_geoid) AS k, count(*) OVER () AS n
           FROM populated WHERE city_code = 'CA'),
cells AS (SELECT i.tract_geoid, i.year, i.month, i.dow, i.hour, sum(i.severity) / max(p.population) AS risk
          FROM incidents i JOIN populated p USING (tract_geoid) GROUP BY ALL),
hours AS (SELECT 'train' AS range, unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2016-12-31 23:00', INTERVAL 1 HOUR)) AS datetime
          UNION ALL
          SELECT 'test', unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-12-31 23:00', INTERVAL 1 HOUR))),
parts AS (SELECT *, CAST(year(datetime) AS INT) AS year, CAST(month(datetime) AS INT) AS month,
                 CAST(isodow(datetime) - 1 AS INT) AS dow, CAST(hour(datetime) AS INT) AS hour FROM hours),
filled AS (SELECT h.*, t.tract_geoid, t.k, t.n, coalesce(c.risk, 0.0) AS risk
           FROM parts h CROSS JOIN tracts t
           LEFT JOIN cells c ON c.tract_geoid = t.tract_geoid AND c.year = h.year AND c.month = h.month
                            AND c.dow = h.dow AND c.hour = h.hour),
bound AS (SELECT range, 20 * stddev_pop(risk) AS b FROM filled GROUP BY range)
SELECT range, tract_geoid, datetime, year, month, dow, hour,
       [CAST(x AS INT) FOR x IN string_split(lpad(bin(k), CAST(length(bin(n)) AS INT), '0'), '')] AS tract_bits,
       CASE WHEN risk < b THEN risk ELSE 0.0 END AS risk
FROM filled JOIN bound USING (range)
