"""Models trained on historical shop data. Each forecast is backtested on a holdout period."""
