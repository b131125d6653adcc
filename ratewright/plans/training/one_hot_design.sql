-- The design rows of the linear models.
SELECT policy_id, split,
       [1, veh_power, veh_age, driv_age, bonus_malus, age_x_bonus, log_density,
        is_young_driver, is_senior_driver, has_malus, is_old_vehicle, is_high_power]
       || [(veh_brand = level)::DOUBLE FOR level IN levels.brands[2:]]
       || [(veh_gas = level)::DOUBLE FOR level IN levels.fuels[2:]]
       || [(area = level)::DOUBLE FOR level IN levels.areas[2:]]
       || [(region = level)::DOUBLE FOR level IN levels.regions[2:]] AS design
FROM (SELECT *, (SELECT lists FROM training_levels AS lists) AS levels FROM rated_policies)
