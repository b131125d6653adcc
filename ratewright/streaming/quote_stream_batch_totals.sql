-- The final totals per batch.
SELECT * EXCLUDE (cents, last_received_at), cents / 100 AS total_premium, last_received_at FROM batch_totals
