"""Column-level measures and helpers (money, exact rounding, day differences, text keys)."""
