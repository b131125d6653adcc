-- Moves between tiers from the all-linear tariff to each challenger.
WITH tiered AS (
    SELECT *, CASE WHEN annual_premium >= 200 THEN 'HIGH' WHEN annual_premium >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS tier
    FROM premium_combinations
)
SELECT new.combination, old.tier AS old_tier, new.tier AS new_tier, count(*) AS n_policies,
       count(*) FILTER (new.annual_premium > old.annual_premium) AS n_dearer,
       avg(old.annual_premium) AS mean_old, avg(new.annual_premium) AS mean_new
FROM tiered AS old JOIN tiered AS new USING (policy_id)
WHERE old.combination = 'GLM x GLM' AND new.combination <> 'GLM x GLM'
GROUP BY ALL
