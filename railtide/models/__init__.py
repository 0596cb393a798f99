"""Select training data, then fit, register, apply and evaluate one delay model per line."""
