"""Series summaries for the report: latest vs. peak, summary cards, coverage and chart data."""
