-- Each policy at risk with the totals of its claims and its repaired claim count.
SELECT policy_id, exposure, claimnb_corrupted,
       CASE claimnb_corrupted WHEN 1 THEN own.n ELSE claim_nb END AS claim_nb,
       coalesce(own.capped, 0) AS total_claim_amount, coalesce(own.uncapped, 0) AS total_claim_amount_raw,
       own.capped / own.n AS avg_claim_amount, own.largest AS max_claim_amount,
       own.n_large AS n_large_claims, (own.n > 0)::INT AS has_claim,
       veh_power, veh_age, veh_brand, veh_gas, driv_age, bonus_malus, area, log_density, region
FROM stg_policies AS policy, LATERAL (
    SELECT count(*) AS n, sum(claim_amount) AS capped, sum(claim_amount_raw) AS uncapped,
           max(claim_amount_raw) AS largest, count(nullif(is_large_claim, 0)) AS n_large
    FROM stg_claims AS claim
    WHERE claim.policy_id = policy.policy_id
) AS own
