"""Statistical models of ratings and financials, trained and scored with Spark."""
