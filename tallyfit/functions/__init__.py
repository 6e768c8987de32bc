"""Column expressions. All of them run inside the JVM and support both batch and streaming DataFrames."""
