"""Data sinks: reports, exports and writes to external stores."""
