"""Batch jobs that load listings from the API through the bronze, silver and gold layers."""
