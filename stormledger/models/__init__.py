"""Statistical models fitted to losses and exposure."""
