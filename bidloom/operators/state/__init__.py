"""Per-user state: rolling impression counters and recent wins."""
