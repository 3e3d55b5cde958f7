"""Survey batch jobs. Each job writes its results to an output directory."""
