-- Counts and the premium in cents per batch, each request once.
SELECT batch_id, count(*) AS n_requests, count(*) FILTER (status = 'rejected') AS n_rejected,
       count(*) FILTER (risk_tier = 'LOW') AS n_low_risk, count(*) FILTER (risk_tier = 'MEDIUM') AS n_medium_risk,
       count(*) FILTER (risk_tier = 'HIGH') AS n_high_risk,
       coalesce(sum((100 * pure_premium)::HUGEINT), 0) AS cents, max(received_at) AS last_received_at
FROM (SELECT DISTINCT request_id, batch_id, received_at FROM quote_requests) JOIN quote_batch USING (request_id)
WHERE batch_id IS NOT NULL
GROUP BY batch_id
