"""A bike-share warehouse on Spark: load, validate, curate and analyse stations, bikes, riders and rentals."""

__version__ = "0.1.0"
