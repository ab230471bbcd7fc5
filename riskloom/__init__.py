"""Credit-risk labels, models, scores and explanations from payment histories, on Apache Spark."""

__version__ = "0.1.0"
