"""Movie recommendations, rating rankings and tabular machine learning as Spark jobs."""

__version__ = "0.1.0"
