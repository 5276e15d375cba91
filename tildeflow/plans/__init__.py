"""End-to-end plans: storing layers and loading whole releases."""
