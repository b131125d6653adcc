-- What claims cost.
SELECT count(*) AS n_policies, avg(avg_claim_amount) AS mean_cost,
       median(avg_claim_amount) AS median_cost, max(avg_claim_amount) AS max_cost
FROM mart_sev_features
