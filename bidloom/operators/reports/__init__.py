"""Reports over the auction result and impression logs."""
