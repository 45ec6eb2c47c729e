"""Column expressions shared by the plans; all run inside the JVM except
Unicode normalisation, which is a vectorised pandas UDF."""
