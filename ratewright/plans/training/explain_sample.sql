-- Up to 2,000 held-out policies per model.
SELECT model, policy_id,
       row_number() OVER (PARTITION BY model ORDER BY md5(policy_id::VARCHAR), policy_id)::INT AS sample_rank
FROM held_out_policies
QUALIFY sample_rank <= 2000
