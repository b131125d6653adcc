-- The failing fields of each request.
SELECT request_id, len(errors) = 0 AS is_valid, errors
FROM (
    SELECT DISTINCT request_id, list_where(
        ['veh_power', 'veh_age', 'veh_brand', 'veh_gas', 'driv_age', 'bonus_malus', 'area', 'density', 'region', 'exposure'],
        [passes IS NOT TRUE FOR passes IN [
            veh_power BETWEEN 4 AND 15, veh_age BETWEEN 0 AND 100, veh_brand IS NOT NULL, veh_gas IS NOT NULL,
            driv_age BETWEEN 18 AND 100, bonus_malus BETWEEN 50 AND 350, area IS NOT NULL,
            isfinite(density) AND density >= 1, region IS NOT NULL, coalesce(exposure, 1) BETWEEN 0.001 AND 1
        ]]) AS errors
    FROM quote_requests
)
