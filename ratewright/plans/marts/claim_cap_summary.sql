-- What the cap removes.
SELECT count(*) AS n_claims, any_value(p99_threshold) AS p99_threshold,
       count(*) FILTER (is_large_claim = 1) AS n_large,
       sum(claim_amount_raw) AS total_raw, sum(claim_amount) AS total_capped,
       (total_raw - total_capped) / total_raw AS excess_share
FROM stg_claims
