"""Planning models fitted to the logs."""
