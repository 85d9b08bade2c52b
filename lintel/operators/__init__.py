"""Generic DataFrame operators, parameterized by column names, category codes and thresholds."""
