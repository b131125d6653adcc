-- One row per field of every non-empty delivered line, unquoted.
WITH lines AS (
    SELECT kind, file_name, line_no, regexp_replace(line_text, '\r$', '') AS line
    FROM (SELECT 'policy' AS kind, * FROM policy_lines UNION ALL SELECT 'claim', * FROM claim_lines)
), split AS (
    SELECT *, regexp_extract_all(',' || CASE WHEN line_no = 1 THEN ltrim(line, chr(65279)) ELSE line END,
                                 ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS fields
    FROM lines
    WHERE line <> ''
)
SELECT kind, file_name, line_no, n_fields, position,
       CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
            ELSE field END AS content
FROM (SELECT *, len(fields) AS n_fields, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM split)
