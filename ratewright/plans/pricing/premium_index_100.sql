-- Premiums relative to the dearest.
SELECT policy_id, premium AS annual_premium, round_even(100 * premium / max(premium) OVER (), 1) AS premium_index
FROM scored_policies
