"""Data sources and sinks: schema definitions, CSV exports and warehouse tables."""
