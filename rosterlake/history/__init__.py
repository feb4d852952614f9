"""Point-in-time history, complementing the marts, which show only current values."""
