-- How often the portfolio claims.
SELECT count(*) AS n_policies, coalesce(sum(claim_nb), 0)::BIGINT AS n_claims,
       coalesce(sum(exposure), 0) AS exposure, avg(claim_nb) AS claims_per_policy,
       sum(claim_nb) / sum(exposure) AS claims_per_year, avg((claim_nb = 0)::INT) AS zero_claim_share
FROM mart_freq_features
