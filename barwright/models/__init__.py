"""Models trained on bars: vote weights, next-bar direction, volatility and bad tick detection."""
