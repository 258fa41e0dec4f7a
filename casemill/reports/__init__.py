"""Reports on a study's cases and controls, for checking definitions and planning analyses."""
