"""Storage layer: the landing folder, warehouse tables and shared scratch space."""
