"""Light-rail ridership analytics on Spark: from raw gate counts to monthly reports."""

__version__ = "0.1.0"
