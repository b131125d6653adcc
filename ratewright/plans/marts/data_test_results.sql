-- The 29 data tests, from the tested columns laid out as one long table.
WITH declared (table_name, test_name, columns) AS (
    VALUES ('raw_freq', 'not_null', ['idpol', 'exposure', 'claimnb']),
           ('raw_sev', 'not_null', ['idpol', 'claimamount']),
           ('stg_policies', 'not_null', ['policy_id', 'exposure', 'claim_nb', 'bonus_malus', 'log_density']),
           ('stg_claims', 'not_null', ['policy_id', 'claim_amount', 'claim_amount_raw']),
           ('int_policy_claims', 'not_null', ['policy_id', 'claim_nb', 'exposure', 'has_claim']),
           ('mart_freq_features', 'not_null', ['policy_id', 'claim_nb', 'exposure', 'log_exposure']),
           ('mart_sev_features', 'not_null', ['policy_id', 'avg_claim_amount']),
           ('raw_freq', 'unique', ['idpol']),
           ('stg_policies', 'unique', ['policy_id']),
           ('int_policy_claims', 'unique', ['policy_id']),
           ('mart_freq_features', 'unique', ['policy_id']),
           ('mart_sev_features', 'unique', ['policy_id']),
           ('int_policy_claims', 'accepted_values', ['has_claim'])
), tested AS (
    SELECT 'raw_freq' AS table_name, * FROM raw_freq
    UNION ALL BY NAME SELECT 'raw_sev' AS table_name, * FROM raw_sev
    UNION ALL BY NAME SELECT 'stg_policies' AS table_name, * FROM stg_policies
    UNION ALL BY NAME SELECT 'stg_claims' AS table_name, * FROM stg_claims
    UNION ALL BY NAME SELECT 'int_policy_claims' AS table_name, * FROM int_policy_claims
    UNION ALL BY NAME SELECT 'mart_freq_features' AS table_name, * FROM mart_freq_features
    UNION ALL BY NAME SELECT 'mart_sev_features' AS table_name, * FROM mart_sev_features
), cells AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tested)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
)
SELECT table_name, column_name, test_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(CASE test_name
           WHEN 'not_null' THEN CASE WHEN cell IS NULL OR NOT isfinite(TRY_CAST(cell AS DOUBLE)) THEN n END
           WHEN 'unique' THEN (cell IS NOT NULL AND n > 1)::INT
           ELSE (cell NOT IN ('0', '1'))::INT
       END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM (SELECT table_name, test_name, unnest(columns) AS column_name FROM declared)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, test_name
