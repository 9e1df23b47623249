"""Column expressions for event times, line formats and URLs. All of them run inside the JVM."""
