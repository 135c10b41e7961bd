"""Writers for job outputs, raw files and CSV reports."""
