"""End-to-end plans: single reports, batches of report requests."""
