-- Actual and expected claims and losses per level.
SELECT feature, category, count(*) AS n_policies,
       sum(claim_nb)::BIGINT AS actual_claims, sum(glm_rate * exposure) AS expected_claims,
       sum(total_claim_amount) AS actual_loss, sum(premium * exposure) AS expected_loss,
       actual_claims / expected_claims AS claim_ratio, actual_loss / expected_loss AS loss_ratio
FROM scored_policies UNPIVOT (category FOR feature IN (veh_brand, veh_gas, area, region))
GROUP BY feature, category
