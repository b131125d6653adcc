-- The tier limits against the portfolio's percentiles.
SELECT unnest(['LOW', 'MEDIUM']) AS risk_tier, unnest([100, 200])::DOUBLE AS fixed_limit,
       unnest([0.4, 0.8])::DOUBLE AS target_share,
       unnest([avg((premium < 100)::INT), avg((premium < 200)::INT)]) AS share_below,
       unnest(quantile_cont(premium, [0.4, 0.8])) AS percentile_limit
FROM scored_policies
HAVING count(*) > 0
