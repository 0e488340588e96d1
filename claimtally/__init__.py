"""Payment ownership and agent commission for debt collection, on Apache Spark."""

__version__ = "0.1.0"
