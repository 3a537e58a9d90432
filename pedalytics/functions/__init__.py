"""Column-expression helpers: local-time buckets, feed JSON schemas and
query-string handling.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation."""
