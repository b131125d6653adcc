-- Mean and exact percentiles per combination.
SELECT combination, count(*) AS n_policies, avg(annual_premium) AS mean_premium,
       quantile_cont(annual_premium, 0.25) AS p25, quantile_cont(annual_premium, 0.75) AS p75,
       quantile_cont(annual_premium, 0.99) AS p99
FROM premium_combinations
GROUP BY combination
