"""Dashboard panels and incident reports over the scheduler's run log."""
