"""Machine-learning workflows on Spark: customer spend prediction, customer
segmentation, inventory risk classification and revenue forecasting."""
