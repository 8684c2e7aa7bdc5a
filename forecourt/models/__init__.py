"""Price models. Spark reduces the data to bounded-size aggregates, and NumPy fits models to them."""
