"""Column helpers: JSON, time, numbers, temperature, geography and masks."""
