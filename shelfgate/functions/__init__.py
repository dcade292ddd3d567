"""Column expressions for strings, numbers, timestamps, money and CSV; all run in the JVM."""
