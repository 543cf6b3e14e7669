"""Data quality checks on the warehouse and the migration that identify potential report errors and their causes."""
