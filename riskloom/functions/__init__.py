"""Column expressions: numbers, money, times, CSV fields and JSON fields. All of them run inside the JVM."""
