"""Column expressions for vectors, feature maps, kernels, margins, metrics and random sampling."""
