-- Both feeds' time text as timestamps with calendar parts, one row per raw row.
WITH parsed AS (
  SELECT 'typed' AS source, record_id AS id,
         CASE WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M')
              THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS datetime
  FROM typed_feed
  UNION ALL
  SELECT 'text', report_no,
         CASE WHEN regexp_full_match(date_occurred, '\d{2}/\d{2}/\d{4}') AND time_occurred >= 0
                   AND time_occurred // 100 <= 23 AND time_occurred % 100 <= 59
              THEN try_strptime(date_occurred, '%m/%d/%Y')
                   + to_minutes(CAST(60 * (time_occurred // 100) + time_occurred % 100 AS BIGINT)) END
  FROM text_feed)
SELECT source, id, datetime, CAST(hour(datetime) AS INT) AS hour, CAST(isodow(datetime) - 1 AS INT) AS dow,
       CAST(month(datetime) AS INT) AS month, CAST(year(datetime) AS INT) AS year,
       CAST(day(datetime) - 1 AS INT) AS day, CAST(day(last_day(datetime)) AS INT) AS days_in_month
FROM parsed
