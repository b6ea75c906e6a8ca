"""Sources and sinks: landing-folder CSV exports and keyed result tables."""
