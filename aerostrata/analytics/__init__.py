"""Traffic reports on carriers, airports and routes."""
