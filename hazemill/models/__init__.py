"""Training jobs. Each fits a model on Spark, saves it and writes holdout error metrics."""
