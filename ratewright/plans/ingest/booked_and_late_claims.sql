-- The booked claims together with the delivered ones.
SELECT idpol, claimamount FROM claims
UNION ALL
SELECT idpol, claimamount FROM ingest_claim_files
