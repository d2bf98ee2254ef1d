"""Graph analytics on the similar-product graph."""
