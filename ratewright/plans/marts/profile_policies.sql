-- Size and ranges of the raw policies.
SELECT count(*) AS n_rows, min(claimnb) AS min_claimnb, max(claimnb) AS max_claimnb,
       min(exposure) FILTER (isfinite(exposure)) AS min_exposure,
       max(exposure) FILTER (isfinite(exposure)) AS max_exposure,
       count(*) FILTER (idpol <= 24500) AS n_corrupt
FROM policies
