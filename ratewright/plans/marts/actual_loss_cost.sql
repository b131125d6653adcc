-- Claims and losses per year at risk.
SELECT policy_id, exposure, claim_nb / exposure AS claim_rate, total_claim_amount,
       total_claim_amount / exposure AS loss_cost
FROM int_policy_claims
