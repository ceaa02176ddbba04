"""Borrower-level default models, trained on early vintages and tested on later ones."""
