"""Job entry points: ``f(spark, root, ...) -> DataFrame`` over the market tables under ``root``."""
