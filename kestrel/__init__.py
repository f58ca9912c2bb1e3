"""kestrel: DataFrame operators for text ranking, parent/child scoring, survey roll-ups,
time-series resampling and classical machine learning, expressed on Spark SQL and MLlib."""

__version__ = "0.1.0"
