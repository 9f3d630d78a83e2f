"""Column-level helpers.  Every function returns a ``Column`` that Spark
evaluates natively inside whole-stage code generation."""
