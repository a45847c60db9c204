"""ML pricing models: an expiry classifier whose risk score feeds a discount regressor."""
