-- Claims per year and expected claims.
SELECT policy_id, glm_rate, gbm_rate, glm_rate * exposure AS glm_claims, gbm_rate * exposure AS gbm_claims
FROM scored_policies
