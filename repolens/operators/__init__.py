"""DataFrame operators: feed decoders, fact builders, ranking, graphs and sketches."""
