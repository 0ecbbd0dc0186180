"""DataFrame-to-DataFrame operators, grouped by layer and purpose."""
