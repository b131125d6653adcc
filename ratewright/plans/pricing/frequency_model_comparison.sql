-- Held-out errors of the frequency models.
SELECT method, count(*) AS n_val, sum(y)::BIGINT AS actual_claims, sum(m) AS expected_claims,
       sqrt(avg((y - m) ^ 2)) AS rmse, 2 * sum(y * ln(greatest(y, 1) / m) - y + m) AS deviance
FROM (SELECT method, claim_nb AS y, rate * exposure AS m FROM held_out_predictions)
GROUP BY method
