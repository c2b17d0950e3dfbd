"""Column expressions shared by the operators (see ``expressions``)."""
