"""Reports, views, quality checks and analytics over the rental star."""
