"""Reports on vehicles, drivers, routes, deliveries and customers, built directly from the operational tables."""
