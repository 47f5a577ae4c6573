"""Analytics on valid trips: revenue, demand, routes and the zone network."""
