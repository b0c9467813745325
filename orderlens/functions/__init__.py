"""Column expressions built from native Spark functions, which run entirely in the JVM."""
