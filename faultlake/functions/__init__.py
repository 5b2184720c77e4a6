"""Column expressions. Nothing here shuffles, runs a job or leaves the JVM."""
