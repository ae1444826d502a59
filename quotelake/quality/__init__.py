"""Data quality checks for source feeds and the layers derived from them."""
