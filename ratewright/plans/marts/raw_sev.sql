-- Claims as booked.
SELECT idpol, claimamount FROM claims
