-- The four pairings of frequency and cost.
SELECT *, frequency * cost AS annual_premium
FROM (
    SELECT policy_id, unnest(['GLM x GLM', 'GLM x GBM', 'GBM x GLM', 'GBM x GBM']) AS combination,
           unnest([glm_rate, glm_rate, gbm_rate, gbm_rate]) AS frequency,
           unnest([glm_cost, gbm_cost, glm_cost, gbm_cost]) AS cost
    FROM scored_policies
)
