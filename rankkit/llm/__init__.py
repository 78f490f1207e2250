"""Training-data preparation at corpus scale: cleaning, deduplication,
decontamination, classification and tokenization of document tables.

Every operator takes and returns DataFrames. Null texts count as empty.
Columns that an operator adds replace input columns of the same name.
"""
