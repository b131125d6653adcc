-- Counts that disagree with the claim records, outside the repaired range.
SELECT policy_id, claim_nb, count(claim_amount) AS n_claim_records,
       CASE WHEN n_claim_records = 0 THEN 'no_records'
            WHEN claim_nb = 0 THEN 'not_reported'
            WHEN n_claim_records > claim_nb THEN 'more_records'
            ELSE 'fewer_records' END AS kind
FROM stg_policies LEFT JOIN stg_claims USING (policy_id)
WHERE claimnb_corrupted = 0
GROUP BY policy_id, claim_nb
HAVING claim_nb <> count(claim_amount)
