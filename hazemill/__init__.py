"""Air-quality ingest, calibration, forecasting and alerting on Apache Spark."""
