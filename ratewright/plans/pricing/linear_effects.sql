-- What each feature adds to a risk's linear score.
SELECT id, model, feature, number * coalesce(coefficient, 0) AS effect
FROM risk_values LEFT JOIN saved_terms USING (model, feature, category)
