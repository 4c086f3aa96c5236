"""Customer segmentation: features, k-means, silhouettes, the model registry, diagnostics."""
