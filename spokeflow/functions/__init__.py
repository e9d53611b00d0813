"""Column expressions. All are composed from Spark built-ins and run inside the JVM."""
