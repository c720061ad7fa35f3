"""Film credits: the cumulative actor dimension, its SCD Type 2 history, and reports on both."""
