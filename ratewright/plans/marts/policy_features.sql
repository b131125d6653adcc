-- The policy-claims table with the six derived features.
SELECT *, driv_age::BIGINT * bonus_malus AS age_x_bonus,
       ((driv_age < 25) IS TRUE)::INT AS is_young_driver, ((driv_age > 70) IS TRUE)::INT AS is_senior_driver,
       (bonus_malus > 100)::INT AS has_malus,
       ((veh_age > 10) IS TRUE)::INT AS is_old_vehicle, ((veh_power >= 9) IS TRUE)::INT AS is_high_power
FROM int_policy_claims
