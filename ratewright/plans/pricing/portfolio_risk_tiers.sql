-- The risk tiers of each region.
SELECT region, CASE WHEN premium >= 200 THEN 'HIGH' WHEN premium >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       count(*) AS n_policies, count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share,
       avg(premium) AS mean_premium, sum(total_claim_amount) / sum(exposure) AS loss_cost
FROM scored_policies
GROUP BY region, risk_tier
