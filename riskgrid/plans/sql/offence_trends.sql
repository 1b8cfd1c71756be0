-- Monthly incidents per city and category, gaps filled, against the same month a year earlier.
WITH {incident_ctes},
dated AS (SELECT city_code, category, year * 12 + month - 1 AS mth FROM incidents),
span AS (SELECT city_code, min(mth) AS a, max(mth) AS b FROM dated GROUP BY 1),
months AS (SELECT c.city_code, c.category, unnest(range(s.a, s.b + 1)) AS mth
           FROM (SELECT DISTINCT city_code, category FROM dated) c JOIN span s USING (city_code)),
filled AS (SELECT m.*, (SELECT count(*) FROM dated d
                        WHERE d.city_code = m.city_code AND d.category = m.category AND d.mth = m.mth) AS n FROM months m)
SELECT f.city_code, f.category, CAST(f.mth // 12 AS INT) AS year, CAST(f.mth % 12 + 1 AS INT) AS month, f.n,
       o.n AS n_year_ago, CASE WHEN o.n > 0 THEN 100.0 * (f.n - o.n) / o.n END AS change_pct
FROM filled f LEFT JOIN filled o ON o.city_code = f.city_code AND o.category = f.category AND o.mth = f.mth - 12
