"""Column expressions for listing fields. All of them run inside the JVM."""
