"""curata: curate raw survey form exports into typed tables and summarise them on Spark."""

__version__ = "0.1.0"
