"""Where raw marketplace tables come from and where layers are published."""
