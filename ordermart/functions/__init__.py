"""Column expressions shared by the loaders, models and reports."""
