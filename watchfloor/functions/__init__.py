"""Column expressions for timestamps, JSON values, CSV text and exact arithmetic. All of them run in the JVM."""
