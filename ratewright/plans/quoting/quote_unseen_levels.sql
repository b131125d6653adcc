-- Requested codes that a model has no level for.
SELECT model, feature, category, count(*) AS n_requests,
       count(*) / (SELECT count(*) FROM quote_features) AS request_share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT request_id, feature, category, unnest(['frequency', 'severity']) AS model
    FROM quote_features UNPIVOT (category FOR feature IN (veh_brand, veh_gas, area, region))
)
JOIN (SELECT DISTINCT request_id, received_at FROM quote_requests) USING (request_id)
ANTI JOIN saved_levels USING (model, feature, category)
GROUP BY model, feature, category
