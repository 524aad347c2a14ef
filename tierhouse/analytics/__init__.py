"""Reports and audits for the feed and the bronze, silver and gold layers."""
