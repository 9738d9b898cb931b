"""Column expressions shared by the operators: kinds, missing values, labels,
histogram bins, sampling keys and normal-distribution helpers."""
