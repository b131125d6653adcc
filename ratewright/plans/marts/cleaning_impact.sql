-- Rows dropped or changed by each cleaning rule.
WITH kept AS (
    SELECT * FROM policies WHERE isfinite(exposure) AND exposure > 0
), counted (rule_name, n_rows) AS (
    VALUES ('exposure_dropped', (SELECT count(*) FROM policies) - (SELECT count(*) FROM kept)),
           ('exposure_raised', (SELECT count(*) FROM kept WHERE exposure < 0.001)),
           ('exposure_capped', (SELECT count(*) FROM kept WHERE exposure > 1)),
           ('count_flagged', (SELECT count(*) FROM kept WHERE idpol <= 24500)),
           ('count_floored', (SELECT count(*) FROM kept WHERE idpol > 24500 AND coalesce(claimnb, -1) < 0)),
           ('bonus_capped', (SELECT count(*) FROM kept WHERE coalesce(bonusmalus, 151) > 150)),
           ('density_floored', (SELECT count(*) FROM kept WHERE coalesce(density, 0) < 1 OR NOT isfinite(density))),
           ('amount_dropped', (SELECT count(*) FROM claims) - (SELECT count(*) FROM stg_claims)),
           ('amount_capped', (SELECT count(*) FROM stg_claims WHERE is_large_claim = 1))
)
SELECT *, n_rows / nullif(CASE WHEN rule_name LIKE 'amount%' THEN (SELECT count(*) FROM claims)
                               ELSE (SELECT count(*) FROM policies) END, 0) AS share
FROM counted
