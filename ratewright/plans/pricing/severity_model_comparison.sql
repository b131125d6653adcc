-- Held-out errors of the severity models.
SELECT method, count(*) AS n_val, avg(y) AS actual_mean, avg(m) AS predicted_mean,
       sqrt(avg(ln(y / m) ^ 2)) AS log_rmse, 2 * sum((y - m) / m - ln(y / m)) AS deviance
FROM (SELECT method, avg_claim_amount AS y, cost AS m FROM held_out_predictions WHERE has_claim = 1)
GROUP BY method
