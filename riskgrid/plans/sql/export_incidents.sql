-- All incidents with their city labels, keys and coordinates.
WITH {incident_ctes}
SELECT i.incident_id, c.city_name AS city, c.state, c.country, i.datetime, i.category,
       i.key1 AS location_key1, i.key2 AS location_key2, i.key3 AS location_key3, i.y AS latitude, i.x AS longitude
FROM incidents i LEFT JOIN city_registry c USING (city_code)
