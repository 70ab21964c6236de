"""Column expressions for tokens, numbers and geometry. All of them are evaluated in the JVM."""
