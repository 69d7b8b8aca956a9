"""Models trained on comment traffic. Fitting runs in Spark; only parameters are collected to the driver."""
