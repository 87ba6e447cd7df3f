-- An emptied ledger.
SELECT processed_id, date_processed FROM ledger WHERE false
