"""Model operations on Spark: validate, train, promote, score and monitor a dataset grader."""

__version__ = "0.1.0"
