"""Jobs that write to tables. Each is safe to rerun after an interruption at any point."""
