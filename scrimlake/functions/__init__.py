"""Column expressions for cleaning, parsing and computing metrics; all of them run in the JVM."""
