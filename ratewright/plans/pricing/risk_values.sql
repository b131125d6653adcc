-- One row per risk, model and feature: a number, or a category that counts as the number 1.
SELECT unnest(['frequency', 'severity']) AS model, *
FROM (
    SELECT id, feature, '' AS category, number
    FROM (SELECT * REPLACE (age_x_bonus::DOUBLE AS age_x_bonus) FROM risks)
    UNPIVOT (number FOR feature IN (veh_power, veh_age, driv_age, bonus_malus, age_x_bonus, log_density,
                                    is_young_driver, is_senior_driver, has_malus, is_old_vehicle, is_high_power))
    UNION ALL
    SELECT id, feature, category, 1
    FROM risks UNPIVOT (category FOR feature IN (veh_brand, veh_gas, area, region))
)
