-- Ten equal-width bins cell risk from its minimum to its maximum; the last bin is closed.
WITH {incident_ctes},
cells AS (
  SELECT sum(i.severity) / max(p.population) AS risk
  FROM incidents i JOIN populated p USING (tract_geoid)
  GROUP BY i.tract_geoid, i.year, i.month, i.dow, i.hour),
span AS (SELECT min(risk) AS lo, max(risk) AS hi FROM cells),
bins AS (
  SELECT CAST(b AS INT) AS bin, lo + (hi - lo) * b / 10 AS lower,
         CASE WHEN b = 9 THEN hi ELSE lo + (hi - lo) * (b + 1) / 10 END AS upper, b = 9 AS last
  FROM span CROSS JOIN (SELECT unnest(range(0, 10)) AS b) r WHERE hi > lo)
SELECT b.bin, b.lower, b.upper,
       count(c.risk) FILTER (WHERE c.risk >= b.lower AND (c.risk < b.upper OR (b.last AND c.risk = b.upper))) AS n
FROM bins b CROSS JOIN cells c
GROUP BY b.bin, b.lower, b.upper
