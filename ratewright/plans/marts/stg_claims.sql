-- Positive claims, capped at their 99th percentile.
SELECT idpol AS policy_id, claimamount AS claim_amount_raw, least(claimamount, cap) AS claim_amount,
       (claimamount > cap)::INT AS is_large_claim, cap AS p99_threshold
FROM (
    SELECT *, quantile_cont(claimamount, 0.99) OVER () AS cap
    FROM raw_sev
    WHERE isfinite(claimamount) AND claimamount > 0
)
