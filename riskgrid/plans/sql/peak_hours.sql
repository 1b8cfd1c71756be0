-- Per visitor request: the two hours with the highest mean forecast over the visit (ties: earlier hour) and the 24-hour mean.
WITH {incident_ctes},
{request_ctes},
{visit_ctes},
ranked AS (
  SELECT request_id, hour, mean_risk,
         row_number() OVER (PARTITION BY request_id ORDER BY round(mean_risk, 12) DESC NULLS LAST, hour) AS rank,
         avg(mean_risk) OVER (PARTITION BY request_id) AS all_hours_mean
  FROM hour_means)
SELECT request_id, CAST(rank AS INT) AS rank, CAST(CASE WHEN mean_risk IS NOT NULL THEN hour END AS INT) AS hour,
       mean_risk, all_hours_mean
FROM ranked WHERE rank <= 2
