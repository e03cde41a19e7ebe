"""Column expressions for the text, number, file and message formats. All run inside the JVM."""
