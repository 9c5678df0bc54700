"""Column expressions that never shuffle or fail on bad input. All but ``boards`` run in the JVM."""
