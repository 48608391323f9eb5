"""The retail preset: silver cleaning, gold modeling, publishing and the runnable jobs."""
