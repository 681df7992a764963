"""Query plans: bronze, report, dimensions, quality checks and the pipeline."""
