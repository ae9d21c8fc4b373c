"""Column expressions shared by the readers and operators. All of them run in the JVM."""
