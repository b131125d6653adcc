-- Mean absolute deviation of each feature's linear effect.
WITH deviations AS (
    SELECT own.model, feature,
           CASE WHEN min(effect) OVER alike = max(effect) OVER alike THEN 0
                ELSE abs(effect - avg(effect) OVER alike) END AS deviation
    FROM linear_effects AS own JOIN held_out_policies AS policy ON id = policy_id AND own.model = policy.model
    WINDOW alike AS (PARTITION BY own.model, feature)
)
SELECT model, feature, avg(deviation) AS importance,
       importance / nullif(max(importance) OVER (PARTITION BY model), 0) AS relative_importance,
       row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature)::INT AS place
FROM deviations
GROUP BY model, feature
