-- When the stream has been read to its end, the live table is the booking fact.
SELECT * FROM fct_bookings
