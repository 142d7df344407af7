"""Column expressions and scalar functions. None of them triggers a Spark job."""
