"""Column expressions for business measures and their underlying numeric, datetime and string operations."""
