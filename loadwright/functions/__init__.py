"""Column expressions. All use built-in Spark functions and execute in the JVM."""
