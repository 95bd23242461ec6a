"""Column expressions that run in the JVM without shuffling or reading data."""
