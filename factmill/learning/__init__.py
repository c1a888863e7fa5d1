"""Statistical taggers, a parser and similarity models, trained on parsed articles."""
