-- Held-out errors of the four combinations.
SELECT combination, count(*) AS n_val, avg(annual_premium) AS mean_premium,
       sqrt(avg((loss_cost - annual_premium) ^ 2)) AS rmse,
       sqrt(avg(ln((1 + loss_cost) / (1 + annual_premium)) ^ 2) FILTER (loss_cost > 0)) AS log_rmse,
       row_number() OVER (ORDER BY rmse, combination DESC) = 1 AS is_best
FROM held_out_premiums
GROUP BY combination
