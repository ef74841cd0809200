"""Models trained on the activity log. Predictions include the actual values for evaluation."""

# Train/test split date: the first day of the test period.
CUTOFF_DATE = "2024-10-01"
