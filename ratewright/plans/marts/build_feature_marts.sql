-- Control totals of the five layers.
SELECT 'stg_policies' AS table_name, count(*) AS n_rows, count(DISTINCT policy_id) AS n_policies,
       coalesce(sum(claim_nb), 0)::BIGINT AS sum_claim_nb, NULL::DOUBLE AS sum_amount
FROM stg_policies
UNION ALL
SELECT 'stg_claims', count(*), count(DISTINCT policy_id), NULL, coalesce(sum(claim_amount), 0)
FROM stg_claims
UNION ALL
SELECT 'int_policy_claims', count(*), count(DISTINCT policy_id), coalesce(sum(claim_nb), 0)::BIGINT,
       coalesce(sum(total_claim_amount), 0)
FROM int_policy_claims
UNION ALL
SELECT 'mart_freq_features', count(*), count(DISTINCT policy_id), coalesce(sum(claim_nb), 0)::BIGINT, NULL
FROM mart_freq_features
UNION ALL
SELECT 'mart_sev_features', count(*), count(DISTINCT policy_id), coalesce(sum(claim_nb), 0)::BIGINT,
       coalesce(sum(total_claim_amount), 0)
FROM mart_sev_features
