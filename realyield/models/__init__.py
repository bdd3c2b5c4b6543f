"""Models trained across all funds and wallets."""
