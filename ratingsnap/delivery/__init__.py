"""Publishing jobs for the CSV report, its audit trail, stored reports and extracts."""
