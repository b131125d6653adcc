-- The ten dearest policies per region.
SELECT region, row_number() OVER (PARTITION BY region ORDER BY round_even(premium, 2) DESC, policy_id)::INT AS place,
       policy_id, round_even(premium, 2) AS annual_premium, driv_age, bonus_malus
FROM scored_policies
QUALIFY place <= 10
