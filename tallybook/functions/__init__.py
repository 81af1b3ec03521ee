"""Column expressions for time, money, prices and text formats, all evaluated in the JVM."""
