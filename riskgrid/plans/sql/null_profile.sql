-- Rows and nulls per column of both raw feeds.
SELECT 'typed_feed' AS table_name, column_name, rows, nulls FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) - count(record_id) AS record_id, count(*) - count(case_number) AS case_number,
                  count(*) - count(date_text) AS date_text, count(*) - count(block_address) AS block_address,
                  count(*) - count(iucr) AS iucr, count(*) - count(primary_type) AS primary_type,
                  count(*) - count(description) AS description, count(*) - count(location_description) AS location_description,
                  count(*) - count(arrest) AS arrest, count(*) - count(domestic) AS domestic, count(*) - count(ward) AS ward,
                  count(*) - count(census_tract) AS census_tract, count(*) - count(latitude) AS latitude,
                  count(*) - count(longitude) AS longitude, count(*) - count(updated_on) AS updated_on FROM typed_feed)
  ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'text_feed', column_name, rows, nulls FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) - count(report_no) AS report_no, count(*) - count(date_reported) AS date_reported,
                  count(*) - count(date_occurred) AS date_occurred, count(*) - count(time_occurred) AS time_occurred,
                  count(*) - count(area_name) AS area_name, count(*) - count(crime_code_description) AS crime_code_description,
                  count(*) - count(premise_description) AS premise_description, count(*) - count(location_text) AS location_text
           FROM text_feed)
  ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE nulls)
