"""Sources and sinks: landing CSV lines and the stored trip tables."""
