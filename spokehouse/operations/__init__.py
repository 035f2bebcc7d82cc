"""Network operations: station inventory, rebalancing, routing and maintenance."""
