-- The data tests, on layers built from the delivered files.
-- read raw_freq as ingest_policy_files
-- read raw_sev as ingest_claim_files
SELECT * FROM data_test_results
