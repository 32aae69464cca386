"""Reports and forecasts on tasks and runs."""
