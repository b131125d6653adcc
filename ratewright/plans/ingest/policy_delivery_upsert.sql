-- The policies with each id's last delivery laid over them.
SELECT * EXCLUDE (file_name, line_no),
       CASE WHEN file_name IS NULL THEN 'kept'
            WHEN idpol IN (SELECT idpol FROM policies) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (SELECT * FROM raw_freq UNION ALL BY NAME SELECT * FROM ingest_policy_files WHERE idpol IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY idpol ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
