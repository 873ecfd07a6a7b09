"""Where data comes from and goes to: input tables, lake zones, lookup CSV, warehouse tables."""
