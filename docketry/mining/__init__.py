"""Data mining on the published tables: entity resolution, market basket analysis and complaint theme extraction."""
