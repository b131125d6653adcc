-- Per batch, with the mean premium rounded in whole-number arithmetic.
SELECT * EXCLUDE (cents, last_received_at, n),
       (cents // n + (2 * (cents % n) + cents // n % 2 > n)::INT) / 100 AS portfolio_mean_pp
FROM (SELECT *, greatest(n_requests - n_rejected, 1) AS n FROM batch_totals)
