"""End-to-end workflows for any table: training, config-driven runs, scoring and retraining."""
