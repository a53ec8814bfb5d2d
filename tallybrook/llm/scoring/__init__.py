"""Count-based language models that are trained on a corpus and assign probabilities to texts."""
