"""Training-data preparation: deduplication, scoring, decontamination, archiving and packing of text corpora."""
