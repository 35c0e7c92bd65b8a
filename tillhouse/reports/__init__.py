"""Sales, customer and basket reports built from the raw feeds."""
