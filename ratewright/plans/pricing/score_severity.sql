-- Cost per claim.
SELECT policy_id, glm_cost, gbm_cost FROM scored_policies
