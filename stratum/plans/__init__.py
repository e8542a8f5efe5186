"""Layer jobs and the scheduled refresh built from them."""
