"""Raw source readers and result storage."""
