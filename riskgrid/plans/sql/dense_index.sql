-- Consecutive positions of the tracts that have incidents.
WITH {incident_ctes}
SELECT tract_geoid, CAST(row_number() OVER (ORDER BY tract_geoid) - 1 AS INT) AS position
FROM (SELECT DISTINCT tract_geoid FROM incidents)
