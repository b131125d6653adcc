-- Policies with the unreliable claim counts zeroed and flagged.
SELECT * REPLACE (CASE WHEN idpol <= 24500 THEN 0 ELSE claimnb END AS claimnb),
       (idpol <= 24500)::INT AS claimnb_corrupted
FROM policies
