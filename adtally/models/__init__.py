"""Graph, Markov and machine learning models over the archived records."""
