-- AUC from the rank sum of the claimants.
WITH ranks AS (
    SELECT method, claim_nb > 0 AS claims,
           rank() OVER (PARTITION BY method ORDER BY score) + (count(*) OVER (PARTITION BY method, score) - 1) / 2 AS mid
    FROM (SELECT *, round(rate * exposure, 6) AS score FROM held_out_predictions)
)
SELECT method, count(*) FILTER (claims) AS n_claimants, count(*) FILTER (NOT claims) AS n_others,
       (sum(mid) FILTER (claims) - n_claimants * (n_claimants + 1) / 2) / nullif(n_claimants * n_others, 0) AS auc,
       2 * auc - 1 AS gini
FROM (VALUES ('GLM'), ('GBM')) AS methods (method) LEFT JOIN ranks USING (method)
GROUP BY method
