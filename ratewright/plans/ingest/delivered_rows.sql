-- One row per non-empty data line: its values by column name, and whether it can be used.
WITH declared AS (
    SELECT kind, unnest(names) AS name, type
    FROM (VALUES ('policy', ['idpol', 'claimnb'], 'bigint'),
                 ('policy', ['vehpower', 'vehage', 'drivage', 'bonusmalus'], 'int'),
                 ('policy', ['exposure', 'density'], 'double'),
                 ('policy', ['vehbrand', 'vehgas', 'area', 'region'], 'text'),
                 ('claim', ['idpol'], 'bigint'),
                 ('claim', ['claimamount'], 'double')) AS listed (kind, names, type)
), headers AS (
    SELECT kind, file_name, name, type, min(position) AS position, any_value(n_fields) AS n_fields
    FROM (SELECT *, lower(trim(content, ' "')) AS name FROM delivered_fields WHERE line_no = 1)
    JOIN declared USING (kind, name)
    GROUP BY ALL
), cells AS (
    SELECT kind, file_name, line_no, name, nullif(nullif(content, ''), 'NA') AS cell,
           cell IS NULL OR type = 'text'
           OR regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND CASE type
               WHEN 'double' THEN isfinite(TRY_CAST(cell AS DOUBLE))
               WHEN 'int' THEN TRY_CAST(trim(cell) AS INT) = TRY_CAST(cell AS DOUBLE)
               ELSE TRY_CAST(trim(cell) AS BIGINT) = TRY_CAST(cell AS DOUBLE)
           END AS is_readable
    FROM delivered_fields LEFT JOIN headers USING (kind, file_name, position, n_fields)
    WHERE line_no <> 1
)
SELECT kind, file_name, line_no, map_from_entries(list((name, cell)) FILTER (name IS NOT NULL)) AS cells,
       count(name) FILTER (is_readable) = CASE kind WHEN 'policy' THEN 12 ELSE 2 END AS is_usable
FROM cells
GROUP BY kind, file_name, line_no
