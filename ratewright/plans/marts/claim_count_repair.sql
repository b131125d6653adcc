-- Reported and recomputed counts in the unreliable id range.
SELECT policy_id, claimnb AS reported_claim_nb, claim_nb AS repaired_claim_nb,
       claimnb IS DISTINCT FROM claim_nb AS changed
FROM int_policy_claims JOIN policies ON idpol = policy_id
WHERE claimnb_corrupted = 1
