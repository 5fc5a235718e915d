"""Property sales: cleaning of manually entered records, and price reports on the cleaned data."""
