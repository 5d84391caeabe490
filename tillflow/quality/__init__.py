"""Data quality checks that detect invalid, late or missing data, and what a reload would fix."""
