"""Models trained on silver-layer history. Feature extraction, training and scoring run on Spark."""
