"""Column expressions: parsing, scoring and text formatting, all JVM-side."""
