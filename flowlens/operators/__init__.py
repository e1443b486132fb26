"""DataFrame -> DataFrame building blocks: cleaning, profiling, sampling,
features, detectors and metrics."""
