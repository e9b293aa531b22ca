"""Machine learning models and statistical monitoring for study data."""
