-- Each code's position among the training levels.
SELECT policy_id, split,
       coalesce(list_position((SELECT brands FROM training_levels), veh_brand), 0) - 1 AS veh_brand_code,
       coalesce(list_position((SELECT fuels FROM training_levels), veh_gas), 0) - 1 AS veh_gas_code,
       coalesce(list_position((SELECT areas FROM training_levels), area), 0) - 1 AS area_code,
       coalesce(list_position((SELECT regions FROM training_levels), region), 0) - 1 AS region_code
FROM rated_policies
