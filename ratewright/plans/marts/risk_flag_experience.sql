-- Experience per combination of risk flags.
SELECT *, n_claims / exposure AS frequency,
       frequency / nullif(sum(n_claims) OVER () / sum(exposure) OVER (), 0) AS relativity
FROM (
    SELECT is_young_driver, is_senior_driver, has_malus, is_old_vehicle, is_high_power,
           count(*) AS n_policies, sum(exposure) AS exposure, sum(claim_nb)::BIGINT AS n_claims
    FROM mart_freq_features
    GROUP BY ALL
)
