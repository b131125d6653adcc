-- Experience per level of each rating factor.
SELECT feature, category, count(*) AS n_policies, sum(years) AS exposure, sum(claim_nb)::BIGINT AS n_claims,
       sum(total_claim_amount) AS loss, n_claims / sum(years) AS frequency, avg(avg_claim_amount) AS severity,
       loss / sum(years) AS loss_cost
FROM (SELECT * EXCLUDE (exposure) REPLACE (veh_power::VARCHAR AS veh_power), exposure AS years FROM int_policy_claims)
UNPIVOT INCLUDE NULLS (category FOR feature IN (veh_brand, veh_gas, area, region, veh_power))
GROUP BY feature, category
