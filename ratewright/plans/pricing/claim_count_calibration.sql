-- Policies with 0, 1, 2 and more claims, against their Poisson expectation.
WITH chances AS (
    SELECT method, least(claim_nb, 3) AS observed, unnest([0, 1, 2, 3]) AS k,
           unnest([exp(-m), m * exp(-m), m * m / 2 * exp(-m), 1 - (1 + m + m * m / 2) * exp(-m)]) AS chance
    FROM (SELECT *, rate * exposure AS m FROM held_out_predictions)
)
SELECT method, CASE k WHEN 3 THEN '3+' ELSE k::VARCHAR END AS n_claims, count(*) FILTER (observed = k) AS n_policies,
       sum(chance) AS expected_policies, n_policies / expected_policies AS ratio
FROM chances
GROUP BY method, k
