"""Column expressions. Each takes column names or SQL expressions and runs inside the JVM."""
