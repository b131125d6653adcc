-- The rows to score, by id.
SELECT policy_id AS id, * FROM rated_policies
