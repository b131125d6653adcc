-- The held-out loss after each saved tree, and where stopping would cut.
WITH staged AS (
    SELECT leaf.model, tree_no AS n_trees,
           CASE leaf.model WHEN 'frequency' THEN claim_nb / exposure ELSE avg_claim_amount END AS y,
           exp(sum(leaf_value) OVER (PARTITION BY leaf.model, id ORDER BY tree_no)) AS m
    FROM reached_leaves AS leaf JOIN held_out_policies AS policy ON id = policy_id AND leaf.model = policy.model
), losses AS (
    SELECT model, n_trees, 2 * favg(CASE WHEN model = 'severity' THEN (y - m) / m - ln(y / m)
                                         WHEN y > 0 THEN y * ln(y / m) - y + m
                                         ELSE m END) AS val_loss
    FROM staged
    GROUP BY model, n_trees
), running AS (
    SELECT *, arg_min(n_trees, (val_loss, n_trees)) OVER (PARTITION BY model ORDER BY n_trees) AS best FROM losses
), ended AS (
    SELECT *, coalesce(min(n_trees) FILTER (n_trees = best + 30) OVER whole, max(n_trees) OVER whole) AS last
    FROM running
    WINDOW whole AS (PARTITION BY model)
)
SELECT model, n_trees, val_loss, n_trees <= last AS searched,
       n_trees = max(best) FILTER (n_trees = last) OVER (PARTITION BY model) AS is_best
FROM ended
