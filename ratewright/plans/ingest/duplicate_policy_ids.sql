-- Ids delivered more than once.
SELECT idpol, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(DISTINCT row(claimnb, exposure, vehpower, vehage, drivage, bonusmalus,
                          vehbrand, vehgas, area, density, region)) AS n_versions,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM ingest_policy_files
WHERE idpol IS NOT NULL
GROUP BY idpol
HAVING count(*) > 1
