"""marque: Spark jobs that clean, normalize, publish and query vehicle-catalog and lead data."""
