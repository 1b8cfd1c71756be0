-- Incidents of the twelve months before December 2018 as known then, and in the end.
WITH {incident_ctes},
known AS (
  SELECT 'CA' AS city_code, record_id AS incident_id, min(updated_on) AS at FROM typed_feed GROUP BY 2
  UNION ALL
  SELECT 'CB', report_no, min(CASE WHEN regexp_full_match(date_reported, '\d{2}/\d{2}/\d{4}')
                                   THEN try_strptime(date_reported, '%m/%d/%Y') END) FROM text_feed GROUP BY 2),
dated AS (SELECT i.city_code, date_trunc('month', i.datetime) AS month, k.at
          FROM incidents i JOIN known k USING (city_code, incident_id)),
months AS (SELECT city_code, age, CAST(TIMESTAMP '2018-12-01' - to_months(CAST(age AS INT)) AS TIMESTAMP) AS month
           FROM (SELECT DISTINCT city_code FROM dated), (SELECT unnest(range(1, 13)) AS age)),
shares AS (
  SELECT m.city_code, m.age, avg(CASE WHEN d.at < d.month + to_months(CAST(m.age AS INT)) THEN 1.0 ELSE 0.0 END) AS share
  FROM months m JOIN dated d ON d.city_code = m.city_code AND d.at < TIMESTAMP '2018-12-01'
   AND d.month >= TIMESTAMP '2015-12-01' AND d.month < TIMESTAMP '2017-12-01'
  GROUP BY ALL)
SELECT m.city_code, CAST(year(m.month) AS INT) AS year, CAST(month(m.month) AS INT) AS month,
       count(*) FILTER (d.at < TIMESTAMP '2018-12-01') AS known, max(share) AS share,
       count(*) FILTER (d.at < TIMESTAMP '2018-12-01') / nullif(max(share), 0) AS estimate, count(d.at) AS eventual
FROM months m LEFT JOIN shares s USING (city_code, age) LEFT JOIN dated d ON d.city_code = m.city_code AND d.month = m.month
GROUP BY m.city_code, m.month
