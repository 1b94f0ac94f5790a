"""Column expressions for claim data formats. All run natively in the JVM."""
