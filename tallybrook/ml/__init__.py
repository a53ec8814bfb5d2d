"""Model training and scoring. Every pass over the data runs as a Spark job."""
