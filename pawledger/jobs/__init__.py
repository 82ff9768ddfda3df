"""Jobs that write to the warehouse. Each publishes its tables atomically, so it is safe to interrupt and rerun."""
