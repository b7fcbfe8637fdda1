"""Column expressions. All are native, so no row leaves the JVM."""
