"""Travel-expense jobs built from the generic operators."""
