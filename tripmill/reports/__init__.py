"""Revenue, demand and route reports over the merged trips."""
