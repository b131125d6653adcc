-- One answer per arriving row.
SELECT request_id, received_at, status, expected_claim_freq, expected_claim_cost, pure_premium, risk_tier
FROM quote_requests JOIN quote_batch USING (request_id)
