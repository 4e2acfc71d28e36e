"""Activity, churn and ownership metrics for individual owners and providers."""
