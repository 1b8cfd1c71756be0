-- Incidents in populated tracts over the city's population, by city and year.
WITH {incident_ctes},
city_pop AS (SELECT city_code, sum(population) AS pop FROM areas GROUP BY 1)
SELECT c.city_code, CAST(y.year AS INT) AS year,
       coalesce(CASE WHEN c.pop <> 0 THEN coalesce(n.n, 0) / c.pop END, 0.0) AS rate
FROM city_pop c CROSS JOIN (SELECT unnest(range(2014, 2020)) AS year) y
LEFT JOIN (SELECT i.city_code, i.year, count(*) AS n FROM incidents i JOIN populated p USING (tract_geoid)
           GROUP BY ALL) n ON n.city_code = c.city_code AND n.year = y.year
