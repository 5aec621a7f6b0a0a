"""Column expressions over readings: parsing, status, location, clamping, seasonal terms."""
