-- The usable claim lines, typed.
SELECT file_name, line_no, trim(cells['idpol'])::BIGINT AS idpol, cells['claimamount']::DOUBLE AS claimamount
FROM (SELECT * REPLACE (CASE WHEN is_usable THEN cells END AS cells) FROM delivered_rows)
WHERE kind = 'claim' AND is_usable
