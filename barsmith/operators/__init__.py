"""Pure DataFrame -> DataFrame operators: staging, models, checks, factors, reports."""
