"""Estimators that fit either one small model per series or one large model through Spark aggregations."""
