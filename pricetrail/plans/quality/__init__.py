"""Data quality checks for raw responses, models and stored SCD histories."""
