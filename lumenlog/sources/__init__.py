"""See the package docstring of lumenlog."""
