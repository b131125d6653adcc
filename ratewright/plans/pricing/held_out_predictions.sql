-- Each validation policy once per method.
SELECT *, unnest(['GLM', 'GBM']) AS method, unnest([glm_rate, gbm_rate]) AS rate, unnest([glm_cost, gbm_cost]) AS cost
FROM scored_policies
WHERE split = 'validation'
