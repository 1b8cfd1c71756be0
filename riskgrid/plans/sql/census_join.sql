-- Census-block populations joined to block geometries, block codes padded.
SELECT g.geoid10, g.tractce10,
       CASE WHEN length(g.blockce10) = 4 THEN '0' || g.blockce10 ELSE '00' || g.blockce10 END AS block_code,
       p.total_population, g.the_geom
FROM census_pop p JOIN block_geoms g ON p.census_block_full = g.geoid10
