-- Offence descriptions of both feeds containing 'THEFT', with row counts.
SELECT v AS value, count(*) AS n
FROM (SELECT description AS v FROM typed_feed UNION ALL SELECT crime_code_description FROM text_feed)
WHERE contains(v, 'THEFT') GROUP BY v
