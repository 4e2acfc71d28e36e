"""Read source tables and cost sheets, and persist results to shared storage."""
