"""Models that provide advisory estimates for the accountant. They never modify booked amounts."""
