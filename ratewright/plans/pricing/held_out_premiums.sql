-- Each validation policy's four premiums beside its actual loss cost.
SELECT policy_id, combination, annual_premium, loss_cost
FROM premium_combinations JOIN actual_loss_cost USING (policy_id) JOIN train_val_split USING (policy_id)
WHERE split = 'validation'
