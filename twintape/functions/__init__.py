"""Column expressions that run on the JVM, never raise on invalid data and ignore the session time zone."""
