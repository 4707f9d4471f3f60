"""Column-level helpers: every one is a built-in Spark expression, so it runs
inside whole-stage code generation.  The Avro codec in ``avro`` is the one
exception and runs over Arrow batches."""
