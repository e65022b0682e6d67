"""Detection of text quality issues: misspelled words and repetitive spans."""
