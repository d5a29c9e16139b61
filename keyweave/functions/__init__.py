"""Column expressions. Nothing here shuffles or runs a job."""
