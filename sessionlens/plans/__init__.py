"""Task-driven plans: decoding stored tasks and running session analyses."""
