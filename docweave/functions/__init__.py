"""Column expressions used by the agreement jobs; all run inside the JVM."""
