-- City CB's incidents: one row per report, classified, placed in the strictly containing tract.
WITH {incident_ctes}
SELECT incident_id, city_code, tract_geoid, category, severity, ppo, violence, key1, key2, key3, locgroup,
       x, y, datetime, hour, dow, month, year
FROM incidents WHERE city_code = 'CB'
