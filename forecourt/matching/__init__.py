"""Entity resolution: match ids and name variants that refer to the same branch or dealer."""
