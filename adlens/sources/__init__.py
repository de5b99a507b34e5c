"""Reading raw feeds with declared schemas, and writing marts and views."""
