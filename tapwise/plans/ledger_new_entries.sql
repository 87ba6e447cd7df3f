-- Unseen reading ids stamped with the run date.
SELECT DISTINCT r.consumption_id AS processed_id, DATE '2020-09-01' AS date_processed
FROM readings r WHERE r.consumption_id NOT IN (SELECT processed_id FROM ledger)
