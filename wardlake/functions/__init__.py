"""Column expressions. All are built-ins, so they run in generated code on the JVM."""
