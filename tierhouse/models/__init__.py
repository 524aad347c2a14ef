"""Models that impute missing listing fields and predict run outcomes."""
