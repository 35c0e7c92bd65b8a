"""Storage for cleaned data: versioned tables, plain file exports and the catalog."""
