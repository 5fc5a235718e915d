"""Column expressions for text cleaning, timezone-naive timestamps and safe arithmetic."""
