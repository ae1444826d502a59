"""The raw, clean and curated jobs, and the entry point that launches them and reports their status."""
