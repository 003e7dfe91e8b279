"""Star-rating prediction on Spark: collaborative filtering blended with gradient-boosted trees."""

__version__ = "0.1.0"
