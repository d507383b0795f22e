"""Reading inputs with their declared schemas, and writing stage tables."""
