-- The streamed table ends up equal to a batch load.
SELECT * FROM ingest_policy_files
