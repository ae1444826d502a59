"""Job monitoring based on launch requests and status messages."""
