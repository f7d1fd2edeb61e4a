"""Risk models: fitting, tuning, saving, loading and scoring."""
