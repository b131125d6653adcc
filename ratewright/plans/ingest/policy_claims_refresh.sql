-- The policy-claims table, rebuilt from all claims.
-- read raw_sev as booked_and_late_claims
SELECT policy_id, claim_nb, has_claim, total_claim_amount, total_claim_amount_raw, avg_claim_amount,
       max_claim_amount, n_large_claims,
       (SELECT count(*) FROM ingest_claim_files WHERE idpol = policy_id AND claimamount > 0) AS n_new_claims
FROM int_policy_claims
