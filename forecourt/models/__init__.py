"""Statistical models of prices, demand, dealers and branches."""
