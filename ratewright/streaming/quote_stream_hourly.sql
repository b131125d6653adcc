-- Traffic per UTC hour and outcome.
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, coalesce(risk_tier, 'REJECTED') AS outcome,
       count(*) AS n_requests, avg(pure_premium) AS mean_premium
FROM quote_stream
GROUP BY ALL
