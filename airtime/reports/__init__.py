"""Read-only reports on audiences, content and revenue."""
