SELECT file_date, booking_id, customer_id, booking_date, amount, quantity, hotel_name
FROM travel_bookings
