-- Actual losses against both premiums, by decile of the challenger's premium over the all-linear one.
WITH pairs AS (
    SELECT policy_id, new.combination, exposure AS years, total_claim_amount,
           old.annual_premium AS old_premium, new.annual_premium AS new_premium
    FROM held_out_premiums AS old JOIN held_out_premiums AS new USING (policy_id) JOIN actual_loss_cost USING (policy_id)
    WHERE old.combination = 'GLM x GLM' AND new.combination <> 'GLM x GLM'
), ordered AS (
    SELECT *, count(*) OVER (PARTITION BY combination) AS n,
           row_number() OVER (PARTITION BY combination ORDER BY round(new_premium / old_premium, 6), policy_id) AS position
    FROM pairs
)
SELECT combination, (10 * (position - 1) // n + 1)::INT AS decile, count(*) AS n_policies, sum(years) AS exposure,
       sum(total_claim_amount) / sum(years) AS loss_cost,
       sum(old_premium * years) / sum(years) AS linear_premium,
       sum(new_premium * years) / sum(years) AS challenger_premium
FROM ordered
GROUP BY combination, decile
