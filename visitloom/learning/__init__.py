"""Models of visit behaviour. Rows are aggregated in Spark; only model parameters are collected to the driver."""
