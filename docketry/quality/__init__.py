"""Data quality checks for every stage: uploads, scans, record boundaries, extractor calls and published tables."""
