"""Domain-independent DataFrame operators, designed to tolerate heavy key skew."""
