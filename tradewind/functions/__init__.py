"""Column expressions shared by the reports: exact rounding, time spans,
month starts, category labels and geographic distance."""
