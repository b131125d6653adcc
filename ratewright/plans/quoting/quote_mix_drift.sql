-- The mix of requests against that of the training policies.
WITH sides AS (
    SELECT COLUMNS('^(side|veh_brand|veh_gas|area|region|is_.*|has_malus)$')::VARCHAR
    FROM (SELECT 'policy' AS side, * FROM rated_policies WHERE split = 'train'
          UNION ALL BY NAME SELECT 'request' AS side, * FROM quote_features)
), counts AS (
    SELECT feature, category, count(*) FILTER (side = 'policy') AS n_policies,
           count(*) FILTER (side = 'request') AS n_requests,
           n_policies / nullif(sum(n_policies) OVER (PARTITION BY feature), 0) AS policy_share,
           n_requests / nullif(sum(n_requests) OVER (PARTITION BY feature), 0) AS request_share
    FROM sides UNPIVOT (category FOR feature IN (COLUMNS(* EXCLUDE side)))
    GROUP BY feature, category
)
SELECT *, (request_share - policy_share) * ln(nullif(request_share, 0) / nullif(policy_share, 0)) AS drift
FROM counts
