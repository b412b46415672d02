-- One row per record (copies share seq and every column).
SELECT DISTINCT passengerId, flightId, "from", "to", date, seq, received_at FROM flight_log
