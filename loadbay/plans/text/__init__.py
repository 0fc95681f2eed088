"""Next-word prediction from documents: tokenization, vocabulary ids, training examples, probabilities and sampling."""
