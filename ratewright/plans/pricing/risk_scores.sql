-- The four predictions of each risk.
WITH linear AS (
    SELECT id, model, exp(sum(effect) + any_value(coefficient)) AS glm
    FROM linear_effects JOIN (SELECT model, coefficient FROM saved_terms WHERE feature = 'intercept') USING (model)
    GROUP BY id, model
), boosted AS (
    SELECT id, model, exp(fsum(leaf_value)) AS gbm FROM reached_leaves GROUP BY id, model
)
SELECT id, max(glm) FILTER (model = 'frequency') AS glm_rate, max(gbm) FILTER (model = 'frequency') AS gbm_rate,
       max(glm) FILTER (model = 'severity') AS glm_cost, max(gbm) FILTER (model = 'severity') AS gbm_cost
FROM linear JOIN boosted USING (id, model)
GROUP BY id
