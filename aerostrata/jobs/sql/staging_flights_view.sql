SELECT * FROM $staged_flights
