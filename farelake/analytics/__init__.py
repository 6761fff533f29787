"""Reports on revenue, demand, routes and the fleet, computed from the enriched trips."""
