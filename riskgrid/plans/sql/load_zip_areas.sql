-- Every ZIP area with its multipolygon (a Polygon wrapped as one polygon, rings closed).
SELECT zcta5ce10 AS zipcode, city_code,
       list_transform(CASE geometry_type WHEN 'Polygon' THEN [CAST(CAST(coordinates AS JSON) AS DOUBLE[][][])]
                           WHEN 'MultiPolygon' THEN CAST(CAST(coordinates AS JSON) AS DOUBLE[][][][]) END,
                      lambda poly: list_transform(poly, lambda ring:
                        CASE WHEN ring[len(ring)] = ring[1] THEN ring ELSE list_append(ring, ring[1]) END)) AS shape
FROM zip_areas
