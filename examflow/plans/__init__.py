"""Domain jobs. Each public job takes ``(spark, folder)`` plus keyword parameters and
returns a DataFrame; the DataFrame-level builders it composes are public too."""
