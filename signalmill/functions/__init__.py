"""Column expressions that run in the JVM and never raise on malformed values, even in ANSI mode."""
