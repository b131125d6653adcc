-- What a load writes and rejects.
SELECT 'raw_freq' AS table_name, (SELECT count(DISTINCT file_name) FROM policy_lines) AS n_files,
       count(*) AS n_written,
       (SELECT count(*) FROM delivered_rows WHERE kind = 'policy' AND NOT is_usable) AS n_quarantined,
       count(DISTINCT idpol) AS n_policies, count(*) FILTER (claimnb_corrupted = 1) AS n_flagged
FROM ingest_policy_files
UNION ALL
SELECT 'raw_sev', (SELECT count(DISTINCT file_name) FROM claim_lines), count(*),
       (SELECT count(*) FROM delivered_rows WHERE kind = 'claim' AND NOT is_usable), count(DISTINCT idpol), 0
FROM ingest_claim_files
