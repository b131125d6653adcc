-- One row with the sorted training levels of each categorical feature.
SELECT list_sort(list(DISTINCT veh_brand)) AS brands, list_sort(list(DISTINCT veh_gas)) AS fuels,
       list_sort(list(DISTINCT area)) AS areas, list_sort(list(DISTINCT region)) AS regions
FROM rated_policies
WHERE split = 'train'
