"""Jobs for preparing language-model training text: cleaning, deduplication,
scanning, tokenizing, packing, formatting and scoring."""
