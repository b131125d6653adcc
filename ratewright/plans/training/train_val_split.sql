-- Each policy's side of the split.
SELECT policy_id,
       CASE WHEN list_count([veh_power, veh_age, driv_age]) + list_count([veh_brand, veh_gas, area, region]) < 7
                THEN 'excluded'
            WHEN md5('42:' || policy_id) < 'cccccccc' THEN 'train'
            ELSE 'validation' END AS split
FROM stg_policies
