"""Data sources and sinks: the paginated API, stored tables and the run log database."""
