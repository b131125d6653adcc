-- Policies at risk, cleaned.
SELECT idpol AS policy_id,
       CASE WHEN exposure < 0.001 THEN 0.001 WHEN exposure > 1 THEN 1 ELSE exposure END AS exposure,
       CASE WHEN claimnb > 0 THEN claimnb ELSE 0 END AS claim_nb,
       claimnb_corrupted, vehpower AS veh_power, vehage AS veh_age,
       upper(trim(vehbrand, ' ')) AS veh_brand, upper(trim(vehgas, ' ')) AS veh_gas,
       drivage AS driv_age,
       CASE WHEN bonusmalus < 150 THEN bonusmalus ELSE 150 END AS bonus_malus,
       upper(trim(area, ' ')) AS area,
       ln(CASE WHEN isfinite(density) AND density > 1 THEN density ELSE 1 END) AS log_density,
       trim(region, ' ') AS region
FROM raw_freq
WHERE isfinite(exposure) AND exposure > 0
