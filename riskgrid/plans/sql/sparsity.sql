-- Cells, positive cells, share, zeros and all-zero tracts of the 2014-2019 cube, per grain.
WITH {incident_ctes},
grains AS (SELECT * FROM (VALUES ('dow', 7), ('hour', 24), ('hour_of_week', 168)) g(grain, slots)),
scoped AS (
  SELECT i.* FROM incidents i JOIN populated p USING (tract_geoid) WHERE i.year BETWEEN 2014 AND 2019),
positive_cells AS (
  SELECT g.grain, s.tract_geoid, s.year, s.month,
         CASE g.grain WHEN 'dow' THEN s.dow WHEN 'hour' THEN s.hour ELSE 24 * s.dow + s.hour END AS slot
  FROM scoped s CROSS JOIN grains g
  GROUP BY ALL HAVING sum(s.severity) > 0),
per_grain AS (
  SELECT grain, count(*) AS positive, count(DISTINCT tract_geoid) AS busy_tracts FROM positive_cells GROUP BY grain),
n_tracts AS (SELECT count(*) AS n FROM populated)
SELECT g.grain, CAST(t.n * 72 * g.slots AS BIGINT) AS cells, CAST(coalesce(p.positive, 0) AS BIGINT) AS positive,
       CASE WHEN t.n * 72 * g.slots > 0 THEN coalesce(p.positive, 0) / (t.n * 72 * g.slots) END AS share,
       CAST(t.n * 72 * g.slots - coalesce(p.positive, 0) AS BIGINT) AS zeros,
       CAST(t.n - coalesce(p.busy_tracts, 0) AS BIGINT) AS tracts_without_any
FROM grains g CROSS JOIN n_tracts t LEFT JOIN per_grain p USING (grain)
