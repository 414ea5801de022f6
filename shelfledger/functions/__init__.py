"""Scalar helpers that compose built-in Spark SQL expressions, mostly as strings, so they all run in the JVM."""
