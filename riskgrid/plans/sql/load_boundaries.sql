-- The area table: each tract's multipolygon (rings closed), bounding box and resident count.
WITH shapes AS (
  SELECT tract_geoid, city_code,
         CASE geometry_type WHEN 'Polygon' THEN [CAST(CAST(coordinates AS JSON) AS DOUBLE[][][])]
              ELSE CAST(CAST(coordinates AS JSON) AS DOUBLE[][][][]) END AS raw_shape
  FROM tract_bounds),
closed AS (
  SELECT tract_geoid, city_code,
         list_transform(raw_shape, lambda poly: list_transform(poly, lambda ring:
           CASE WHEN ring[len(ring)] = ring[1] THEN ring ELSE list_append(ring, ring[1]) END)) AS shape
  FROM shapes),
vertices AS (SELECT tract_geoid, unnest(flatten(flatten(shape))) AS v FROM closed),
boxes AS (SELECT tract_geoid, min(v[1]) AS min_x, max(v[1]) AS max_x, min(v[2]) AS min_y, max(v[2]) AS max_y
          FROM vertices GROUP BY tract_geoid),
pops AS (
  SELECT census_block_full // 10000 AS tract_geoid, sum(pop) AS population
  FROM (SELECT census_block_full, max(total_population) AS pop FROM census_pop GROUP BY 1) GROUP BY 1)
SELECT c.tract_geoid, c.city_code, c.shape, b.min_x, b.max_x, b.min_y, b.max_y,
       CAST(coalesce(p.population, 0) AS INT) AS population
FROM closed c LEFT JOIN boxes b USING (tract_geoid) LEFT JOIN pops p USING (tract_geoid)
