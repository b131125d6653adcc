-- Actual and predicted claim rate per decile of predicted risk.
SELECT method, (10 * (position - 1) // n + 1)::INT AS decile, count(*) AS n_policies, sum(years) AS exposure,
       sum(claim_nb)::BIGINT AS n_claims, n_claims / sum(years) AS actual_rate,
       sum(rate * years) / sum(years) AS predicted_rate
FROM (
    SELECT method, rate, claim_nb, exposure AS years, count(*) OVER (PARTITION BY method) AS n,
           row_number() OVER (PARTITION BY method ORDER BY round(rate, 6), policy_id) AS position
    FROM held_out_predictions
)
GROUP BY method, decile
