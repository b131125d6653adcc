-- One minus twice the area under each combination's Lorenz curve, by trapezoids.
WITH steps AS (
    SELECT combination, round_even(annual_premium, 2) AS premium, count(*) AS n, sum(exposure) AS years,
           sum(total_claim_amount) AS cost
    FROM held_out_premiums JOIN actual_loss_cost USING (policy_id)
    GROUP BY ALL
), curve AS (
    SELECT *, sum(cost) OVER (PARTITION BY combination ORDER BY premium) - cost / 2 AS height FROM steps
)
SELECT combination, sum(n)::BIGINT AS n_val, sum(years) AS exposure, sum(cost) AS loss,
       1 - 2 * sum(years * height) / nullif(sum(years) * sum(cost), 0) AS gini
FROM curve
GROUP BY combination
