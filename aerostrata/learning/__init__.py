"""Statistical models fitted to the flight records."""
