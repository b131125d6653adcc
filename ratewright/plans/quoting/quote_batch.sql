-- One quote or rejection per request.
-- read risks as requested_risks
SELECT request_id, CASE WHEN is_valid THEN 'quoted' ELSE 'rejected' END AS status,
       round_even(glm_rate, 6) AS expected_claim_freq, round_even(gbm_cost, 2) AS expected_claim_cost,
       round_even(due, 2) AS pure_premium,
       CASE WHEN due >= 200 THEN 'HIGH' WHEN due >= 100 THEN 'MEDIUM' WHEN is_valid THEN 'LOW' END AS risk_tier,
       round_even(glm_rate * gbm_cost, 2) AS annual_premium,
       CASE WHEN is_valid THEN 'GLM x GBM' END AS model_combination
FROM quote_validation
LEFT JOIN (SELECT *, glm_rate * gbm_cost * exposure AS due FROM risks JOIN risk_scores USING (id)) USING (request_id)
