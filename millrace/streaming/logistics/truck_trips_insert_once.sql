SELECT
    booking_id, message_id,
    coalesce(COLUMNS(['gps_provider', 'vehicle_no', 'origin', 'destination']), 'unknown value'),
    distance_km
FROM {{TRIPS}}
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY arrived_at, message_id) = 1
