"""Models trained on candle data. Feature engineering and fitting run in Spark; only coefficients are collected."""
