"""Pick analysis: popularity, frequent itemsets, near-duplicate entries and spelling normalisation."""
