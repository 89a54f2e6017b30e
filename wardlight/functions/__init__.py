"""Column expressions for rules and parsers. All are built-ins underneath and run in the JVM."""
