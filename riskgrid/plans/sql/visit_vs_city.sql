-- Per visitor request: tract and city mean forecast over the visit's days, 9:00 to 21:59, and the tract's excess in percent.
WITH {incident_ctes},
{request_ctes},
{visit_ctes}
SELECT l.request_id, l.tract_geoid, avg(mean_risk) AS tract_mean, avg(city_risk) AS city_mean,
       CASE WHEN avg(city_risk) <> 0 THEN 100 * (avg(mean_risk) - avg(city_risk)) / avg(city_risk) END AS pct
FROM located l LEFT JOIN hour_means h ON h.request_id = l.request_id AND h.hour BETWEEN 9 AND 21
WHERE lower(trim(l.kind)) = 'visitor'
GROUP BY l.request_id, l.tract_geoid
