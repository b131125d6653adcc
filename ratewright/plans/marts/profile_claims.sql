-- Size and ranges of the raw claims.
SELECT count(*) AS n_rows,
       min(claimamount) FILTER (isfinite(claimamount)) AS min_amount,
       max(claimamount) FILTER (isfinite(claimamount)) AS max_amount,
       count(DISTINCT idpol) AS n_policies
FROM claims
