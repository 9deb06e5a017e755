"""Generic DataFrame operators that are independent of the flight data model."""
