"""Metrics for the concentration of network rewards and power among owners."""
