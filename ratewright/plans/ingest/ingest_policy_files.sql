-- The usable policy lines, typed and flagged.
SELECT file_name, line_no, trim(cells['idpol'])::BIGINT AS idpol,
       CASE WHEN idpol <= 24500 THEN 0 ELSE trim(cells['claimnb'])::BIGINT END AS claimnb,
       cells['exposure']::DOUBLE AS exposure,
       trim(cells['vehpower'])::INT AS vehpower, trim(cells['vehage'])::INT AS vehage,
       trim(cells['drivage'])::INT AS drivage, trim(cells['bonusmalus'])::INT AS bonusmalus,
       cells['vehbrand'] AS vehbrand, cells['vehgas'] AS vehgas, cells['area'] AS area,
       cells['density']::DOUBLE AS density, cells['region'] AS region,
       ((idpol <= 24500) IS TRUE)::INT AS claimnb_corrupted
FROM (SELECT * REPLACE (CASE WHEN is_usable THEN cells END AS cells) FROM delivered_rows)
WHERE kind = 'policy' AND is_usable
