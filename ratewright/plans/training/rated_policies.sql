-- The policies that have all features, with their claims and split.
SELECT * FROM policy_features JOIN train_val_split USING (policy_id) WHERE split <> 'excluded'
