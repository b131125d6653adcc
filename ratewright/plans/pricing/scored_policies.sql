-- Rated policies with their predictions and the premium that quotes use.
SELECT *, glm_rate * gbm_cost AS premium FROM rated_policies JOIN risk_scores ON id = policy_id
