-- The final uncapped totals per claiming policy.
SELECT idpol AS policy_id, count(*) AS n_claims, sum(claimamount) AS total_amount, avg(claimamount) AS avg_amount,
       max(claimamount) AS max_amount, idpol IN (SELECT policy_id FROM stg_policies) AS at_risk
FROM claims
WHERE idpol IS NOT NULL AND isfinite(claimamount) AND claimamount > 0
GROUP BY idpol
