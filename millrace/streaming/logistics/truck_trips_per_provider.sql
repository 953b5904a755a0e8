SELECT gps_provider, count(*) AS trips
FROM {{truck_trips_insert_once}}
GROUP BY gps_provider
