-- Claims without a policy at risk.
SELECT idpol AS policy_id,
       CASE WHEN idpol IS NULL THEN 'no_id'
            WHEN idpol IN (SELECT idpol FROM policies) THEN 'not_at_risk'
            ELSE 'no_policy' END AS reason,
       count(*) AS n_claims,
       coalesce(sum(claimamount) FILTER (isfinite(claimamount) AND claimamount > 0), 0) AS lost_amount
FROM claims ANTI JOIN stg_policies ON idpol = stg_policies.policy_id
GROUP BY idpol
