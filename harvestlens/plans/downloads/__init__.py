"""Jobs that process the wide-format production and GDP downloads."""
