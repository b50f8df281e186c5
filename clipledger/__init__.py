"""Build, maintain and analyse a catalog of video metadata with Apache Spark."""

__version__ = "0.1.0"
