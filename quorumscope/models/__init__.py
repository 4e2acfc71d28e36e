"""Models for early warnings, owner segmentation, regime shifts and hidden operator detection."""
