-- The features of each valid request.
WITH stripped AS (
    SELECT DISTINCT * EXCLUDE (veh_brand, veh_gas, area, region),
           regexp_replace(COLUMNS('^(veh_brand|veh_gas|area|region)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM quote_requests JOIN quote_validation USING (request_id)
    WHERE is_valid
)
SELECT request_id, coalesce(exposure, 1) AS exposure, veh_power, veh_age, upper(veh_brand) AS veh_brand,
       upper(veh_gas) AS veh_gas, driv_age, least(bonus_malus, 150) AS bonus_malus,
       driv_age::BIGINT * least(bonus_malus, 150) AS age_x_bonus, upper(area) AS area, ln(density) AS log_density, region,
       (driv_age < 25)::INT AS is_young_driver, (driv_age > 70)::INT AS is_senior_driver,
       (bonus_malus > 100)::INT AS has_malus, (veh_age > 10)::INT AS is_old_vehicle, (veh_power >= 9)::INT AS is_high_power
FROM stripped
