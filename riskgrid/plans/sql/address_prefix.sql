-- Leading block number of each distinct masked address.
SELECT block_address,
       CASE WHEN regexp_matches(block_address, '^([0-9]*)XX?\s') THEN regexp_extract(block_address, '^([0-9]*)XX?\s', 1) END AS prefix
FROM (SELECT DISTINCT block_address FROM typed_feed)
