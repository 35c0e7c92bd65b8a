"""Configuration, tables and orchestration for the sales job."""
