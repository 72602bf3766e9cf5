"""Column expressions shared by the operators: time, JSON records and classifiers."""
